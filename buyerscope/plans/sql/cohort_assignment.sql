-- uses: cohort_facts
SELECT DISTINCT customer_unique_id, month_start AS order_month, cohort_month, cohort_index
FROM cohort_facts
