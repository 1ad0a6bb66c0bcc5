-- uses: order_facts
SELECT * FROM order_facts WHERE COLUMNS(*) IS NOT NULL
