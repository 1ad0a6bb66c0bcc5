-- The exact counts that approx_active_customers estimates.
-- uses: clean_order_facts
SELECT ['month_state', 'month', 'state', 'total'][1 + grouping(month, state)] AS grain,
    coalesce(month, 'all') AS purchase_month, coalesce(state, 'all') AS customer_state,
    count(*) AS fact_rows, count(DISTINCT customer_unique_id) AS persons
FROM (SELECT customer_unique_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
        customer_state AS state
    FROM clean_order_facts)
GROUP BY CUBE (month, state) HAVING count(*) > 0
