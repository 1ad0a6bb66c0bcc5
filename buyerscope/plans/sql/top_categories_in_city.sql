-- uses: clean_order_facts
SELECT row_number() OVER (ORDER BY fact_rows DESC, category)::INT AS list_rank, *
FROM (SELECT product_category_name_english AS category, count(*) AS fact_rows
    FROM clean_order_facts WHERE customer_city = 'sao paulo' GROUP BY category)
QUALIFY list_rank <= 10
