-- uses: cohort_facts client_profiles purchases
WITH bought AS (
    SELECT DISTINCT customer_unique_id, cohort_month, favorite_category, product_id,
        count(DISTINCT customer_unique_id) OVER (PARTITION BY product_id) AS all_buyers
    FROM cohort_facts JOIN client_profiles USING (customer_unique_id)),
offers AS (
    SELECT person.customer_unique_id, peer.product_id, count(*) AS peer_buyers, peer.all_buyers
    FROM (SELECT DISTINCT customer_unique_id, cohort_month, favorite_category FROM bought) AS person
    JOIN bought AS peer USING (cohort_month, favorite_category)
    WHERE peer.customer_unique_id <> person.customer_unique_id GROUP BY ALL)
SELECT customer_unique_id,
    row_number() OVER (PARTITION BY customer_unique_id
        ORDER BY peer_buyers DESC, all_buyers DESC, product_id)::INT AS list_rank,
    product_id, peer_buyers, all_buyers
FROM offers ANTI JOIN (SELECT * FROM purchases JOIN order_items USING (order_id))
    USING (customer_unique_id, product_id)
QUALIFY list_rank <= 5
