-- uses: timed_facts
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_city)::INT AS list_rank, customer_city,
    count(*) AS fact_rows, avg(payment_value) AS mean_payment, avg(freight_value) AS mean_freight,
    avg(delivery_time) AS mean_delivery_days
FROM timed_facts GROUP BY customer_city QUALIFY list_rank <= 10
