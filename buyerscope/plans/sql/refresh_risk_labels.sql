-- uses: activity_scores
SELECT customer_unique_id,
    max(risk_code) FILTER (basis = 'before July 2018') AS previous_code,
    max(risk_code) FILTER (basis = 'clean') AS risk_code,
    CASE WHEN count(*) = 1 THEN 'inserted' WHEN count(DISTINCT risk_code) = 1 THEN 'kept'
        ELSE 'updated' END AS change_kind
FROM activity_scores WHERE basis IN ('clean', 'before July 2018') GROUP BY customer_unique_id
