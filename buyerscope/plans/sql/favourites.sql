-- Each person's most frequent category and city per period, with their codes.
-- uses: period_facts
SELECT *, (dense_rank() OVER (PARTITION BY split ORDER BY favorite_category) - 1)::INT
    AS category_code,
    (dense_rank() OVER (PARTITION BY split ORDER BY main_city) - 1)::INT AS city_code
FROM (
    SELECT DISTINCT ON (split, customer_unique_id)
        split, customer_unique_id, product_category_name_english AS favorite_category
    FROM period_facts GROUP BY 1, 2, 3 ORDER BY count(*) DESC, favorite_category)
JOIN (
    SELECT DISTINCT ON (split, customer_unique_id) split, customer_unique_id,
        customer_city AS main_city
    FROM period_facts GROUP BY 1, 2, 3 ORDER BY count(*) DESC, main_city)
USING (split, customer_unique_id)
