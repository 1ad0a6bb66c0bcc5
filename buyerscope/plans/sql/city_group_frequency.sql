-- uses: clean_order_facts
SELECT if(customer_city IN ('sao paulo', 'rio de janeiro'), 'Large City', 'Other City')
    AS city_group,
    count(DISTINCT customer_id) AS customers, count(*) / customers AS mean_rows
FROM clean_order_facts GROUP BY city_group
