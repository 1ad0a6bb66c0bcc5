-- uses: customer_segments customer_locations
SELECT churn_risk, segment, geolocation_lat, geolocation_lng
FROM customer_segments JOIN customer_locations USING (customer_unique_id)
