-- uses: extended_profiles
WITH cells AS (
    SELECT *, name IN ('num_orders', 'price_mean', 'review_score_mean', 'life_span',
        'category_code',
        'city_code') AS kept
    FROM (UNPIVOT extended_profiles ON COLUMNS(* EXCLUDE customer_unique_id)::DOUBLE))
SELECT a.name AS feature_a, b.name AS feature_b,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation,
    a.kept AND b.kept AS both_kept
FROM cells AS a JOIN cells AS b USING (customer_unique_id) GROUP BY ALL
