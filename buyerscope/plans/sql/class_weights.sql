-- uses: churn_training_set
SELECT risk_code, count(*) AS persons, (1 / count(*)) / sum(1 / count(*)) OVER () AS weight
FROM churn_training_set WHERE split = 'train' GROUP BY risk_code
