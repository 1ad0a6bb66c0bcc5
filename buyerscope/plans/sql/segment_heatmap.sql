-- uses: segment_geo_points
SELECT floor(geolocation_lat)::BIGINT AS cell_lat, floor(geolocation_lng)::BIGINT AS cell_lng,
    churn_risk, segment, count(*) AS persons
FROM segment_geo_points
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY ALL
