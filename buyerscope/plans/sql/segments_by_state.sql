-- uses: customer_segments
WITH homes AS (
    SELECT customer_unique_id, customer_state FROM clean_order_facts
    GROUP BY customer_unique_id, customer_state
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC,
        customer_state) = 1)
SELECT customer_state, segment, churn_risk, count(*) AS persons,
    sum(monetary)::DECIMAL(28, 2) AS monetary,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS state_share
FROM customer_segments JOIN homes USING (customer_unique_id)
GROUP BY customer_state, segment, churn_risk
