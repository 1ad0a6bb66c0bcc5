-- uses: clean_order_facts
SELECT count(*) AS order_count, nullif(corr(size, score), 'NaN') AS correlation
FROM (SELECT count(*) AS size, avg(review_score) AS score FROM clean_order_facts GROUP BY order_id)
