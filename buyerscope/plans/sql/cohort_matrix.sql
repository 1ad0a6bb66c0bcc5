-- uses: cohort_retention
WITH grid AS (
    SELECT cohort_month, unnest((SELECT list(DISTINCT cohort_index) FROM cohort_retention))
        AS cohort_index
    FROM (SELECT DISTINCT cohort_month FROM cohort_retention))
SELECT cohort_month, list(cohort_index ORDER BY cohort_index) AS cohort_indexes,
    list(persons ORDER BY cohort_index) AS persons,
    list(retention ORDER BY cohort_index) AS retention
FROM grid LEFT JOIN cohort_retention USING (cohort_month, cohort_index) GROUP BY cohort_month
