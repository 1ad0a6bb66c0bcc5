-- uses: uncleaned_facts geo_centroids
SELECT customer_unique_id, avg(geolocation_lat) AS geolocation_lat,
    avg(geolocation_lng) AS geolocation_lng
FROM uncleaned_facts
LEFT JOIN geo_centroids ON geolocation_zip_code_prefix = customer_zip_code_prefix GROUP BY ALL
