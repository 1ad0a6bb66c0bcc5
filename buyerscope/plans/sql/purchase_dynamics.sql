-- uses: uncleaned_facts
WITH dated AS (SELECT * FROM uncleaned_facts WHERE order_purchase_timestamp IS NOT NULL)
SELECT *, fact_rows / all_persons AS rows_per_person
FROM (SELECT last_day(order_purchase_timestamp) AS month_end, count(*) AS fact_rows,
        (SELECT count(DISTINCT customer_unique_id) FROM dated) AS all_persons
    FROM dated GROUP BY month_end)
