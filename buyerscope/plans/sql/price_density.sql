-- uses: price_scales
WITH grid AS (
    SELECT measure, unnest(range(200))::INT AS point_no, min(value / unit) AS low,
        max(value / unit) - low AS width, stddev_samp(value / unit) * count(*) ** -0.2 AS h
    FROM price_scales GROUP BY measure HAVING width > 0)
SELECT measure, point_no, x, avg(exp(-0.5 * ((x - value / unit) / h) ** 2) / (h * sqrt(2 * pi())))
    AS density
FROM (SELECT *, low + point_no * width / 199 AS x FROM grid) JOIN price_scales USING (measure)
GROUP BY ALL
