-- uses: price_scales
WITH ranges AS (
    SELECT measure, unit, min(value) AS low, max(value) - min(value) AS width FROM price_scales
    GROUP BY ALL),
counts AS (
    SELECT measure, if(width = 0, 0, least(floor(50 * (value - low) / width), 49))::INT AS bin_no,
        count(*) AS n
    FROM price_scales JOIN ranges USING (measure) GROUP BY ALL)
SELECT measure, bin_no, (low + bin_no * width / 50) / unit AS bin_from,
    (low + (bin_no + 1) * width / 50) / unit AS bin_to, coalesce(n, 0) AS fact_rows
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts
    USING (measure, bin_no)
