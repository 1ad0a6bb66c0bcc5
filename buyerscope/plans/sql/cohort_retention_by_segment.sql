-- uses: cohort_facts customer_segments
SELECT segment, cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS persons,
    persons / first(persons) OVER (PARTITION BY segment, cohort_month ORDER BY cohort_index)
        AS retention
FROM cohort_facts JOIN customer_segments USING (customer_unique_id)
GROUP BY segment, cohort_month, cohort_index
