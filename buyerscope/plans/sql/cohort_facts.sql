-- The clean facts with their person's cohort and the months since it.
-- uses: timed_facts
SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS cohort_index
FROM timed_facts
