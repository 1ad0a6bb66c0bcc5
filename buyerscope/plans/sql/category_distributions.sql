-- uses: uncleaned_facts
SELECT column_name, column_value, count(*) AS fact_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT uncleaned_facts
    ON payment_type, customer_state, seller_state, product_category_name_english
    INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
