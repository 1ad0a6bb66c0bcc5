-- The geolocation rows, with NaN read as null.
-- The test is on text because DuckDB drops isnan() when Parquet statistics show no NaN.
SELECT * REPLACE (
    if(geolocation_lat::VARCHAR LIKE '%nan', NULL, geolocation_lat) AS geolocation_lat,
    if(geolocation_lng::VARCHAR LIKE '%nan', NULL, geolocation_lng) AS geolocation_lng)
FROM geolocation
