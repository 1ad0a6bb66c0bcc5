-- uses: customer_segments uncleaned_facts
WITH labels AS (
    UNPIVOT (SELECT customer_unique_id, segment, churn_risk AS risk FROM customer_segments)
    ON segment, risk INTO NAME label_kind VALUE label),
counts AS (
    SELECT label_kind, label, date_trunc('month', order_purchase_timestamp) AS month, count(*) AS n
    FROM uncleaned_facts JOIN labels USING (customer_unique_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM counts))
        AS month
    FROM (SELECT DISTINCT label_kind, label FROM labels))
SELECT label_kind, label, last_day(month) AS month_end, coalesce(n, 0) AS fact_rows
FROM grid LEFT JOIN counts USING (label_kind, label, month)
