-- The clean facts with their purchase month, their delivery days and the repeat flag.
-- uses: clean_order_facts
SELECT *,
    date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE
        - (order_delivered_customer_date::TIME < order_purchase_timestamp::TIME)::INT
        AS delivery_time,
    count(*) OVER (PARTITION BY customer_id) > 1 AS is_repeat
FROM clean_order_facts
