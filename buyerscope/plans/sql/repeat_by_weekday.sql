-- uses: timed_facts
SELECT (isodow(order_purchase_timestamp) - 1)::INT AS day_of_week, count(*) AS fact_rows,
    avg(is_repeat::INT) AS repeat_share
FROM timed_facts GROUP BY ALL
