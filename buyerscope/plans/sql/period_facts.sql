-- The clean facts twice: as period 'all', and as 'train' or 'test' by their delivery.
-- uses: clean_order_facts
SELECT *, unnest(['all', if(order_delivered_customer_date < '2018-07-01', 'train', 'test')])
    AS split
FROM clean_order_facts
