-- The activity method on several bases: the clean facts, the uncleaned ones and earlier histories.
-- uses: timed_facts uncleaned_facts
WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month
    FROM timed_facts),
facts AS (
    SELECT 'clean' AS basis, * FROM timed_facts
    UNION ALL BY NAME SELECT 'uncleaned' AS basis, * FROM uncleaned_facts
    UNION ALL BY NAME SELECT 'before July 2018' AS basis, * FROM timed_facts
        WHERE month_start < DATE '2018-07-01'
    UNION ALL BY NAME SELECT month::VARCHAR AS basis, * FROM timed_facts
        JOIN months ON month_start <= month),
metrics AS (
    SELECT basis, customer_unique_id,
        (max(max(epoch_us(order_purchase_timestamp))) OVER (PARTITION BY basis)
            - max(epoch_us(order_purchase_timestamp))) // 86400000000 AS recency,
        count(DISTINCT order_id) AS frequency,
        count(product_id) AS monetary
    FROM facts GROUP BY basis, customer_unique_id),
edges AS (
    SELECT basis, quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
        quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
    FROM metrics GROUP BY basis),
ranks AS (
    SELECT metrics.*,
        CASE WHEN recency <= r[1] THEN 4 WHEN recency <= r[2] THEN 3
            WHEN recency <= r[3] THEN 2 ELSE 1 END AS r_rank,
        CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2
            WHEN frequency <= f[3] THEN 3 ELSE 4 END AS f_rank,
        CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2
            WHEN monetary <= m[3] THEN 3 ELSE 4 END AS m_rank,
        5 * r_rank + 3 * f_rank + 2 * m_rank AS tenths
    FROM metrics JOIN edges USING (basis))
SELECT ranks.*, tenths / 10 AS rfm_weighted,
    CASE WHEN tenths <= band[1] THEN 3 WHEN tenths <= band[2] THEN 2 ELSE 1 END AS risk_code,
    ['low', 'medium', 'high'][risk_code] AS churn_risk
FROM ranks
JOIN (SELECT basis, quantile_cont(tenths, [0.25, 0.75]) AS band FROM ranks GROUP BY basis)
    USING (basis)
