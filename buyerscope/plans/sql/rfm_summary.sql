-- uses: rfm_labels_uncleaned
SELECT measure, count(value) AS persons, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value)::DOUBLE AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value)::DOUBLE AS max_value
FROM (VALUES ('recency'), ('frequency'), ('monetary')) AS measures(measure)
LEFT JOIN (UNPIVOT rfm_labels_uncleaned ON recency, frequency,
    monetary INTO NAME measure VALUE value)
    USING (measure)
GROUP BY measure
