-- uses: uncleaned_facts
SELECT name AS column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM uncleaned_facts) AS row_count,
    nulls AS null_rows,
    nulls / nullif((SELECT count(*) FROM uncleaned_facts), 0) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM uncleaned_facts) ON COLUMNS(*)
    INTO NAME name VALUE nulls)
JOIN (UNPIVOT (SELECT typeof(first(COLUMNS(*))) FROM uncleaned_facts) ON COLUMNS(*)
    INTO NAME name VALUE column_type) USING (name)
