-- uses: timed_facts
SELECT row_number() OVER (ORDER BY avg(delivery_time) DESC, customer_city)::INT AS list_rank,
    customer_city, count(*) AS fact_rows, avg(delivery_time) AS mean_delivery_days
FROM timed_facts GROUP BY customer_city QUALIFY list_rank <= 10
