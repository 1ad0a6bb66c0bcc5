-- uses: cohort_retention_by_state
SELECT customer_state, cohort_month, list(cohort_index ORDER BY cohort_index) AS cohort_indexes,
    list(persons ORDER BY cohort_index) AS persons,
    list(retention ORDER BY cohort_index) AS retention
FROM (SELECT DISTINCT customer_state, cohort_month FROM cohort_retention_by_state)
JOIN (SELECT DISTINCT customer_state, cohort_index FROM cohort_retention_by_state)
    USING (customer_state)
LEFT JOIN cohort_retention_by_state USING (customer_state, cohort_month, cohort_index)
GROUP BY customer_state, cohort_month
