-- uses: source_cells
SELECT table_name, column_name, count(*) AS rows_in, count(*) FILTER (copy_no = 1) AS rows_out,
    count(*) FILTER (copy_no = 1 AND value IS NULL) AS null_rows,
    10 * null_rows <= 6 * rows_out AS kept
FROM source_cells GROUP BY table_name, column_name
