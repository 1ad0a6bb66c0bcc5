-- uses: source_cells
WITH links(table_name, column_name, target, target_column) AS (VALUES
    ('order_items', 'order_id', 'shop_orders', 'order_id'),
    ('order_payments', 'order_id', 'shop_orders', 'order_id'),
    ('order_reviews', 'order_id', 'shop_orders', 'order_id'),
    ('shop_orders', 'customer_id', 'shop_customers', 'customer_id'),
    ('order_items', 'product_id', 'products', 'product_id'),
    ('order_items', 'seller_id', 'sellers', 'seller_id'),
    ('products', 'product_category_name', 'category_translations', 'product_category_name'),
    ('shop_customers', 'customer_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
    ('sellers', 'seller_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix')),
referring AS (
    SELECT table_name, column_name, value, true AS refers
    FROM links JOIN source_cells USING (table_name, column_name)),
targets AS (
    SELECT DISTINCT links.table_name, links.column_name, value, true AS known
    FROM links JOIN source_cells AS cells
        ON cells.table_name = target AND cells.column_name = target_column
    WHERE value IS NOT NULL)
SELECT table_name, column_name,
    count(*) FILTER (refers AND value IS NULL) AS null_rows,
    count(*) FILTER (refers AND known) AS matched_rows,
    count(value) FILTER (known IS NULL) AS unmatched_rows,
    count(value) FILTER (refers IS NULL) AS unused_keys
FROM referring FULL JOIN targets USING (table_name, column_name, value)
RIGHT JOIN links USING (table_name, column_name)
GROUP BY ALL
