-- Every uncleaned price on both scales; plain prices are in cents, so that they are exact.
-- uses: uncleaned_facts
SELECT 'price' AS measure, (price::DECIMAL(28, 2) * 100)::DOUBLE AS value, 100 AS unit
FROM uncleaned_facts WHERE price IS NOT NULL
UNION ALL
SELECT 'log_price', ln(price + 1), 1 FROM uncleaned_facts WHERE price > -1
