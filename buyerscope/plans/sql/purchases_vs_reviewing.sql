-- uses: uncleaned_facts
SELECT count(*) AS persons, count(*) FILTER (flag = 1) AS reviewers,
    nullif(corr(purchases, flag), 'NaN') AS correlation
FROM (SELECT count(DISTINCT order_id) AS purchases, sign(count(review_score)) AS flag
    FROM uncleaned_facts WHERE order_id IS NOT NULL GROUP BY customer_unique_id)
