-- uses: coordinate_readings
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
        radians(avg(geolocation_lng)) AS lng,
        [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS xyz
    FROM coordinate_readings WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
    GROUP BY zip),
shipments AS (
    SELECT seller_state, customer_state, score,
        floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
            / 86400000000) AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late,
        2 * 6371 * asin(list_distance(origin.xyz, goal.xyz) / 2) AS km
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items)
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
        USING (order_id)
    LEFT JOIN points AS origin ON origin.zip = seller_zip_code_prefix
    LEFT JOIN points AS goal ON goal.zip = customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS shipments, quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days, avg(is_late::INT) AS late_share,
    avg(score) AS mean_score, avg(km) AS mean_km
FROM shipments WHERE days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
