-- uses: customer_segments timed_facts
WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM timed_facts)
SELECT last_day(month_start) AS month_end,
    count(*) FILTER (churn_risk = 'high') AS high_rows,
    count(*) FILTER (churn_risk = 'medium') AS medium_rows,
    count(*) FILTER (churn_risk = 'low') AS low_rows
FROM months
LEFT JOIN timed_facts USING (month_start)
LEFT JOIN customer_segments USING (customer_unique_id)
GROUP BY ALL
