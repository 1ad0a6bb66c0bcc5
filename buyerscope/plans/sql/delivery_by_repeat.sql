-- uses: timed_facts
SELECT is_repeat, count(*) AS fact_rows, avg(delivery_time) AS mean_delivery_days
FROM timed_facts GROUP BY ALL
