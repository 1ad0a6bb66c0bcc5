-- uses: favourites
SELECT customer_unique_id, count(*) AS num_orders,
    min(payment_value) AS payment_value_min, max(payment_value) AS payment_value_max,
    avg(payment_value) AS payment_value_mean,
    min(payment_installments)::INT AS payment_installments_min,
    max(payment_installments)::INT AS payment_installments_max,
    avg(payment_installments) AS payment_installments_mean,
    min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
    min(review_score) AS review_score_min, max(review_score) AS review_score_max,
    avg(review_score) AS review_score_mean,
    epoch(max(order_purchase_timestamp) - min(order_purchase_timestamp)) AS life_span,
    category_code, city_code
FROM clean_order_facts JOIN favourites USING (customer_unique_id) WHERE split = 'all' GROUP BY ALL
