-- uses: clean_order_facts
SELECT place_kind,
    row_number() OVER (PARTITION BY place_kind ORDER BY count(*) DESC, place)::INT AS list_rank,
    place, count(*) AS fact_rows
FROM (UNPIVOT (
    SELECT customer_state AS state, customer_city AS city, city || ', ' || state AS city_state
    FROM clean_order_facts) ON COLUMNS(*) INTO NAME place_kind VALUE place)
GROUP BY place_kind, place QUALIFY list_rank <= 10
