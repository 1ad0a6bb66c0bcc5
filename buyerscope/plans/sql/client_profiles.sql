-- uses: favourites
SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
    avg(payment_value) AS avg_payment, max(payment_installments)::INT AS max_installments,
    sum(price)::DECIMAL(28, 2) AS total_spent, avg(review_score) AS avg_review,
    epoch(max(order_purchase_timestamp) - min(order_purchase_timestamp)) AS order_duration,
    favorite_category, main_city, category_code, city_code
FROM clean_order_facts JOIN favourites USING (customer_unique_id) WHERE split = 'all' GROUP BY ALL
