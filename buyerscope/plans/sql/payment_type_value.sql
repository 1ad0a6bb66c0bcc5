-- uses: clean_order_facts
SELECT payment_type, count(*) AS fact_rows, avg(payment_value) AS mean_payment
FROM clean_order_facts GROUP BY ALL
