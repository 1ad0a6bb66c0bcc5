-- uses: cohort_facts
WITH cells AS (
    SELECT customer_state, cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS persons
    FROM cohort_facts GROUP BY ALL),
states AS (
    SELECT customer_state, min(cohort_index) AS lowest FROM cells
    GROUP BY ALL HAVING count(DISTINCT cohort_index) >= 2)
SELECT cells.*, cells.persons / base.persons AS retention
FROM cells JOIN states USING (customer_state)
LEFT JOIN cells AS base ON base.customer_state = cells.customer_state
    AND base.cohort_month = cells.cohort_month AND base.cohort_index = lowest
