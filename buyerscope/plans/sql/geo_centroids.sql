-- uses: coordinate_readings
SELECT geolocation_city, geolocation_zip_code_prefix, count(*) AS readings,
    avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
FROM coordinate_readings
WHERE geolocation_city IS NOT NULL AND geolocation_zip_code_prefix IS NOT NULL GROUP BY ALL
