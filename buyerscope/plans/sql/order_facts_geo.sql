-- uses: order_facts
WITH places AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
        geolocation_state AS state
    FROM geolocation)
SELECT facts.*,
    seller.zip AS seller_geolocation_zip_code_prefix,
    min(seller.city) AS seller_geolocation_city,
    seller.state AS seller_geolocation_state,
    buyer.zip AS customer_geolocation_zip_code_prefix,
    min(buyer.city) AS customer_geolocation_city,
    buyer.state AS customer_geolocation_state
FROM order_facts AS facts
LEFT JOIN places AS seller ON seller.zip = seller_zip_code_prefix
LEFT JOIN places AS buyer ON buyer.zip = customer_zip_code_prefix
WHERE payment_sequential IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)
GROUP BY ALL
