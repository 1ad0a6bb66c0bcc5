-- uses: clean_order_facts purchases
WITH checked AS (
    SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
        [t FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date] IF t IS NOT NULL] AS times,
        order_id NOT IN (SELECT order_id FROM purchases) AS no_person,
        order_id NOT IN (SELECT order_id FROM order_items) AS no_items,
        order_id NOT IN (SELECT order_id FROM order_payments) AS no_payments,
        times <> list_sort(times) AS time_order,
        order_id NOT IN (SELECT order_id FROM clean_order_facts) AS not_clean
    FROM shop_orders),
months AS (
    SELECT purchase_month, rule_name, count(*) AS order_count, count(*) FILTER (fails) AS failed
    FROM checked
    UNPIVOT (fails FOR rule_name IN (no_person, no_items, no_payments, time_order, not_clean))
    GROUP BY ALL)
SELECT now.*, now.failed / now.order_count AS failed_share,
    sum(past.failed) / sum(past.order_count) AS baseline_share,
    coalesce(now.failed * sum(past.order_count) > 2 * sum(past.failed) * now.order_count, false)
        AS alert
FROM months AS now LEFT JOIN months AS past ON past.rule_name = now.rule_name
    AND past.purchase_month < now.purchase_month AND now.purchase_month <> 'unknown'
GROUP BY now.purchase_month, now.rule_name, now.order_count, now.failed
