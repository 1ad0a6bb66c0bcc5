-- Every value of the nine source tables as text, with the number of its row among equal rows.
-- uses: measured_products coordinate_readings
WITH source_rows AS (
    SELECT 'shop_orders' AS table_name, to_json(r) AS record FROM shop_orders AS r
    UNION ALL SELECT 'order_items', to_json(r) FROM order_items AS r
    UNION ALL SELECT 'order_payments', to_json(r) FROM order_payments AS r
    UNION ALL SELECT 'order_reviews', to_json(r) FROM order_reviews AS r
    UNION ALL SELECT 'shop_customers', to_json(r) FROM shop_customers AS r
    UNION ALL SELECT 'sellers', to_json(r) FROM sellers AS r
    UNION ALL SELECT 'products', to_json(r) FROM measured_products AS r
    UNION ALL SELECT 'category_translations', to_json(r) FROM category_translations AS r
    UNION ALL SELECT 'geolocation', to_json(r) FROM coordinate_readings AS r)
SELECT table_name, column_name, copy_no, record ->> column_name AS value
FROM (SELECT *, unnest(json_keys(record)) AS column_name
    FROM (SELECT *, row_number() OVER (PARTITION BY table_name, record) AS copy_no
        FROM source_rows))
