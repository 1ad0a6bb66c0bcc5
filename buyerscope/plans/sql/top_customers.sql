-- uses: customer_segments
SELECT row_number() OVER (ORDER BY monetary DESC, customer_unique_id)::INT AS list_rank,
    customer_unique_id, frequency, monetary, cumulative_percent
FROM customer_segments QUALIFY list_rank <= 10
