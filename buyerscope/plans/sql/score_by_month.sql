-- uses: clean_order_facts
SELECT month(order_purchase_timestamp)::INT AS order_month, count(*) AS fact_rows,
    avg(review_score) AS mean_score
FROM clean_order_facts GROUP BY ALL
