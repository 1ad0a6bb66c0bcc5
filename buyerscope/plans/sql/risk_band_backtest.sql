-- uses: activity_scores purchases
SELECT churn_risk, count(*) AS persons, count(later) AS returned, returned / persons AS return_rate
FROM activity_scores
LEFT JOIN (
    SELECT DISTINCT customer_unique_id, true AS later FROM purchases
    WHERE order_purchase_timestamp >= '2018-07-01') USING (customer_unique_id)
WHERE basis = 'before July 2018' GROUP BY churn_risk
