-- uses: clean_order_facts
SELECT (isodow(order_purchase_timestamp) - 1)::INT AS day_of_week, count(*) AS fact_rows
FROM clean_order_facts GROUP BY ALL
