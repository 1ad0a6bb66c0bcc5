-- uses: risk_confusion_matrix
WITH classes AS (
    SELECT true_code::VARCHAR AS label, true_total AS support,
        if(predicted_total = 0, 0, persons / predicted_total) AS p,
        if(true_total = 0, 0, persons / true_total) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        sum(persons) OVER () / sum(true_total) OVER () AS accuracy
    FROM risk_confusion_matrix WHERE true_code = predicted_code
        AND true_total + predicted_total > 0)
SELECT label, support, p AS precision_score, r AS recall_score, f AS f1_score, accuracy FROM classes
UNION ALL
SELECT 'macro', sum(support)::BIGINT, avg(p), avg(r), avg(f), accuracy FROM classes
GROUP BY accuracy
UNION ALL
SELECT 'weighted', sum(support)::BIGINT, sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), accuracy
FROM classes GROUP BY accuracy
