-- Every order of a known person, however incomplete the rest of it is.
SELECT * FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
