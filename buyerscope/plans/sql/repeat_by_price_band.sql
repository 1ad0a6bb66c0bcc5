-- uses: timed_facts
SELECT if(cents < middle, 'Cheap', 'Expensive') AS price_band, middle / 100 AS median_price,
    count(*) AS fact_rows, avg(is_repeat::INT) AS repeat_share
FROM (
    SELECT is_repeat, (price::DECIMAL(28, 2) * 100)::BIGINT AS cents,
        median(cents) OVER () AS middle
    FROM timed_facts)
GROUP BY ALL
