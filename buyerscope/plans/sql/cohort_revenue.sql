-- uses: cohort_facts cohort_retention
WITH payments AS (
    SELECT DISTINCT cohort_month, cohort_index, order_id, payment_sequential, payment_type,
        payment_installments, payment_value
    FROM cohort_facts),
cells AS (
    SELECT cohort_month, cohort_index, sum(payment_value)::DECIMAL(28, 2) AS revenue
    FROM payments GROUP BY ALL)
SELECT cohort_month, cohort_index, persons, cohort_size, revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY cohort_index))::DOUBLE / cohort_size
        AS value_per_person
FROM cells JOIN cohort_retention USING (cohort_month, cohort_index)
