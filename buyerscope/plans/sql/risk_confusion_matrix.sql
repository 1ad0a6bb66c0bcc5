-- uses: customer_segments rfm_labels
WITH outcomes AS (
    SELECT customer_unique_id, risk_code AS true_code,
        list_position(['low', 'medium', 'high'], customer_segments.churn_risk) AS predicted_code
    FROM rfm_labels JOIN customer_segments USING (customer_unique_id)),
cells AS (
    SELECT true_code, predicted_code, count(customer_unique_id) AS persons
    FROM (SELECT true_code, unnest([1, 2, 3]) AS predicted_code
        FROM unnest([1, 2, 3]) AS t(true_code))
    LEFT JOIN outcomes USING (true_code, predicted_code) GROUP BY ALL)
SELECT *, sum(persons) OVER (PARTITION BY true_code)::BIGINT AS true_total,
    sum(persons) OVER (PARTITION BY predicted_code)::BIGINT AS predicted_total
FROM cells
