-- uses: clean_order_facts
SELECT hour(order_purchase_timestamp)::INT AS order_hour, count(*) AS fact_rows
FROM clean_order_facts GROUP BY ALL
