-- uses: clean_order_facts
SELECT ['winter', 'spring', 'summer', 'autumn'][season_order] AS season, season_order,
    count(*) AS fact_rows, avg(review_score) AS mean_score
FROM (SELECT *, [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(order_purchase_timestamp)]
    AS season_order
    FROM clean_order_facts)
GROUP BY season_order
