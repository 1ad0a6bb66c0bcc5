-- uses: clean_order_facts
SELECT seller_state, row_number() OVER (ORDER BY count(*) DESC, seller_state)::INT AS list_rank,
    count(*) AS fact_rows, avg(review_score) AS mean_score
FROM clean_order_facts GROUP BY seller_state
