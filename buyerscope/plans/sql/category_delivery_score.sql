-- uses: timed_facts
WITH categories AS (
    SELECT product_category_name, count(*) AS fact_rows, avg(delivery_time) AS mean_delivery_days,
        avg(review_score) AS mean_score
    FROM timed_facts GROUP BY ALL),
busiest AS (
    SELECT product_category_name,
        row_number() OVER (ORDER BY mean_delivery_days DESC, product_category_name)::INT
            AS slow_rank
    FROM (SELECT * FROM categories ORDER BY fact_rows DESC, product_category_name LIMIT 20))
SELECT * FROM categories LEFT JOIN busiest USING (product_category_name)
