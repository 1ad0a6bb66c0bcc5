-- uses: clean_order_facts
SELECT row_number() OVER (ORDER BY order_count DESC, category)::INT AS list_rank, *
FROM (SELECT product_category_name_english AS category, count(DISTINCT order_id) AS order_count
    FROM clean_order_facts GROUP BY category)
QUALIFY list_rank <= 10
