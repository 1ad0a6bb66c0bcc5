-- The value method with ABC and XYZ classes, once over fact rows and once over distinct payments.
-- uses: clean_order_facts
WITH payments AS (
    SELECT customer_unique_id, order_purchase_timestamp, order_id, payment_sequential, payment_type,
        payment_installments, payment_value, (payment_value::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM clean_order_facts),
metrics AS (
    SELECT grain, customer_unique_id,
        1 + (max(max(epoch_us(order_purchase_timestamp))) OVER (PARTITION BY grain)
            - max(epoch_us(order_purchase_timestamp))) // 86400000000 AS recency,
        if(grain = 'fact', count(*), count(DISTINCT order_id)) AS frequency,
        sum(payment_value)::DECIMAL(28, 2) AS monetary,
        sum(cents) AS spend,
        stddev_samp(payment_value) AS std_dev,
        count(*) * sum(cents * cents) - sum(cents) * sum(cents) AS spread,
        count(*)::HUGEINT * (count(*) - 1) AS pairs
    FROM (SELECT 'fact' AS grain, * FROM payments UNION ALL SELECT DISTINCT 'order', *
        FROM payments)
    GROUP BY grain, customer_unique_id),
edges AS (
    SELECT grain, sum(spend) AS revenue,
        list_distinct(quantile_cont(recency, [0, 0.25, 0.5, 0.75])) AS r,
        list_distinct(quantile_cont(frequency, [0, 0.25, 0.5, 0.75])) AS f,
        list_distinct(quantile_cont(spend::DOUBLE, [0, 0.25, 0.5, 0.75])) AS m
    FROM metrics GROUP BY grain),
bins AS (
    SELECT *,
        greatest(len([e FOR e IN r IF e < recency]) - 1, 0)::INT AS r_bin,
        greatest(len([e FOR e IN f IF e < frequency]) - 1, 0)::INT AS f_quartile,
        greatest(len([e FOR e IN m IF e < spend]) - 1, 0)::INT AS m_quartile,
        sum(spend) OVER (PARTITION BY grain ORDER BY spend DESC, customer_unique_id) AS running
    FROM metrics JOIN edges USING (grain)),
scores AS (
    SELECT *,
        if(grain = 'fact', r_bin, max(r_bin) OVER (PARTITION BY grain) - r_bin) AS r_quartile,
        5 * r_quartile + 3 * f_quartile + 2 * m_quartile AS tenths
    FROM bins)
SELECT grain, customer_unique_id, recency, frequency, monetary, r_quartile, f_quartile, m_quartile,
    r_quartile + f_quartile + m_quartile AS rfm_score,
    tenths / 10 AS rfm_weighted,
    CASE WHEN tenths <= band[1] THEN 'high' WHEN tenths <= band[2] THEN 'medium' ELSE 'low' END
        AS churn_risk,
    (running::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS cumulative_value,
    100 * running / nullif(revenue, 0) AS cumulative_percent,
    CASE WHEN cumulative_percent <= 80 THEN 'A' WHEN cumulative_percent <= 95 THEN 'B' ELSE 'C' END
        AS abc_class,
    std_dev,
    CASE WHEN pairs = 0 THEN 'Single Purchase' WHEN spread <= pairs THEN 'X'
        WHEN spread <= 5000 * 5000 * pairs THEN 'Y' ELSE 'Z' END AS x_category,
    abc_class || '_' || x_category AS segment
FROM scores
JOIN (SELECT grain, quantile_cont(tenths, [0.25, 0.75]) AS band FROM scores GROUP BY grain)
    USING (grain)
