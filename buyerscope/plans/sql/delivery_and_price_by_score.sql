-- uses: timed_facts
SELECT review_score, count(*) AS fact_rows,
    (round_even(100 * sum(delivery_time) / count(*), 0) / 100)::DECIMAL(18, 2)
        AS mean_delivery_days,
    (round_even((100 * sum(price))::HUGEINT / count(*), 0) / 100)::DECIMAL(18, 2) AS mean_price
FROM timed_facts GROUP BY ALL
