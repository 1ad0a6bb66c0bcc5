-- uses: timed_facts
WITH features AS (
    SELECT row_number() OVER () AS fact, review_score, delivery_time, price, freight_value,
        payment_value, payment_installments, product_name_lenght, product_description_lenght,
        product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM timed_facts),
cells AS MATERIALIZED (UNPIVOT features ON COLUMNS(* EXCLUDE fact)::DOUBLE),
matrix AS (
    SELECT a.name AS feature_a, b.name AS feature_b,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value),
            NULL)
            AS correlation,
        a.name = 'review_score' AND b.name != 'review_score' AS is_ranked
    FROM cells AS a JOIN cells AS b USING (fact) GROUP BY ALL)
SELECT feature_a, feature_b, correlation,
    if(is_ranked, row_number() OVER (
        PARTITION BY is_ranked ORDER BY round(correlation, 12) DESC NULLS LAST, feature_b),
            NULL)::INT
        AS driver_rank
FROM matrix
