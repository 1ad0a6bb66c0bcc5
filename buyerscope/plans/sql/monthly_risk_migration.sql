-- uses: activity_scores
SELECT month_end, previous_risk, churn_risk, count(*) AS persons
FROM (
    SELECT last_day(try_cast(basis AS DATE)) AS month_end, churn_risk,
        lag(churn_risk, 1, 'new') OVER (PARTITION BY customer_unique_id ORDER BY basis)
            AS previous_risk
    FROM activity_scores WHERE try_cast(basis AS DATE) IS NOT NULL)
GROUP BY ALL
