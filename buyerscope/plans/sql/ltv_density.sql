-- uses: customer_ltv
WITH visits AS (
    SELECT *, unnest(range(200))::INT AS point_no
    FROM (SELECT ltv, min(ltv) OVER () AS low, max(ltv) OVER () - low AS width,
            stddev_samp(ltv) OVER () * count(*) OVER () ** -0.2 AS h
        FROM customer_ltv)
    WHERE width > 0)
SELECT point_no, x, avg(exp(-0.5 * ((x - ltv) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, low + point_no * width / 199 AS x FROM visits)
GROUP BY ALL
