-- uses: favourites rfm_labels_uncleaned
WITH persons AS (
    SELECT split, customer_unique_id, risk_code, count(*) AS fact_rows, main_city,
        favorite_category,
        avg(payment_value) AS paid, avg(payment_installments) AS parts, avg(price) AS price,
        avg(review_score) AS score
    FROM period_facts JOIN favourites USING (split, customer_unique_id)
    JOIN rfm_labels_uncleaned USING (customer_unique_id) WHERE split != 'all' GROUP BY ALL),
fitted AS (
    SELECT *,
        avg(COLUMNS('^(fact_rows|paid|parts|price|score)$')) FILTER (split = 'train') OVER ()
            AS "\1_mean",
        stddev_pop(COLUMNS('^(fact_rows|paid|parts|price|score)$')) FILTER (split = 'train') OVER ()
            AS "\1_sd"
    FROM persons)
SELECT split, customer_unique_id, risk_code, fact_rows, main_city, favorite_category,
    (fact_rows - fact_rows_mean) / if(fact_rows_sd = 0, 1, fact_rows_sd) AS order_count_z,
    (paid - paid_mean) / if(paid_sd = 0, 1, paid_sd) AS payment_value_z,
    (parts - parts_mean) / if(parts_sd = 0, 1, parts_sd) AS installments_z,
    (price - price_mean) / if(price_sd = 0, 1, price_sd) AS price_z,
    (score - score_mean) / if(score_sd = 0, 1, score_sd) AS review_score_z,
    count(*) FILTER (split = 'train') OVER (PARTITION BY main_city) AS city_frequency,
    count(*) FILTER (split = 'train') OVER (PARTITION BY favorite_category) AS category_frequency
FROM fitted
