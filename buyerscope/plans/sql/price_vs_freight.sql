-- uses: clean_order_facts
WITH cents AS (
    SELECT (price::DECIMAL(28, 2) * 100)::HUGEINT AS p,
        min(p) OVER () AS p0, max(p) OVER () - p0 AS p_range,
        (freight_value::DECIMAL(28, 2) * 100)::HUGEINT AS f,
        min(f) OVER () AS f0, max(f) OVER () - f0 AS f_range
    FROM clean_order_facts)
SELECT least(50 * (p - p0) // greatest(p_range, 1), 49)::INT AS price_bin,
    least(50 * (f - f0) // greatest(f_range, 1), 49)::INT AS freight_bin,
    (min(p0) + price_bin * min(p_range) / 50) / 100 AS price_from,
    (min(f0) + freight_bin * min(f_range) / 50) / 100 AS freight_from,
    count(*) AS fact_rows
FROM cents GROUP BY price_bin, freight_bin
