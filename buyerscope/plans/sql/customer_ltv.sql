-- uses: clean_order_facts
SELECT customer_id, count(DISTINCT order_id) AS num_orders, avg(price) AS avg_price,
    num_orders * avg_price AS ltv
FROM clean_order_facts GROUP BY customer_id
