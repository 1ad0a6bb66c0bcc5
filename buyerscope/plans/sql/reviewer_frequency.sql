-- uses: clean_order_facts
SELECT customer_id IN (SELECT customer_id FROM clean_order_facts WHERE order_status = 'delivered')
        AS has_delivered,
    count(DISTINCT customer_id) AS customers, count(*) / customers AS mean_rows
FROM clean_order_facts GROUP BY has_delivered
