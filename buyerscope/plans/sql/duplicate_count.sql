-- uses: uncleaned_facts clean_order_facts
SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (
    SELECT 'uncleaned' AS stage, count(*) AS row_count, count(DISTINCT facts) AS distinct_rows
    FROM uncleaned_facts AS facts
    UNION ALL
    SELECT 'clean', count(*), count(DISTINCT facts) FROM clean_order_facts AS facts)
