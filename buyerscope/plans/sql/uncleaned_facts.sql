-- uses: order_facts
SELECT * FROM order_facts WHERE customer_unique_id IS NOT NULL
