-- uses: customer_segments rfm_labels
WITH labels AS (
    SELECT segment, x_category, customer_segments.churn_risk, rfm_labels.churn_risk AS rfm_risk
    FROM customer_segments JOIN rfm_labels USING (customer_unique_id))
SELECT label_kind, label, count(*) AS persons, count(*) / (SELECT count(*) FROM labels) AS share
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME label_kind VALUE label)
GROUP BY label_kind, label
