-- uses: cohort_facts
SELECT cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS persons,
    first(persons) OVER (PARTITION BY cohort_month ORDER BY cohort_index) AS cohort_size,
    persons / cohort_size AS retention
FROM cohort_facts GROUP BY cohort_month, cohort_index
