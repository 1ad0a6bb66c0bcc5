-- uses: measured_products
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    payment_sequential, payment_type, payment_installments, payment_value,
    review_score, review_creation_date, review_answer_timestamp,
    product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    seller_zip_code_prefix, seller_city, seller_state, product_category_name_english
FROM shop_orders
LEFT JOIN order_items USING (order_id)
FULL JOIN order_payments USING (order_id)
FULL JOIN order_reviews USING (order_id)
FULL JOIN measured_products USING (product_id)
FULL JOIN shop_customers USING (customer_id)
FULL JOIN sellers USING (seller_id)
LEFT JOIN category_translations USING (product_category_name)
