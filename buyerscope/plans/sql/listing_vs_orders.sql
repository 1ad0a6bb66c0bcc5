-- uses: clean_order_facts
SELECT count(*) AS product_count, nullif(corr(photos, orders), 'NaN') AS photos_correlation,
    nullif(corr(description, facts), 'NaN') AS description_correlation
FROM (SELECT avg(product_photos_qty) AS photos, count(DISTINCT order_id) AS orders,
        avg(product_description_lenght) AS description, count(*) AS facts
    FROM clean_order_facts GROUP BY product_id)
