WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
        if(array_to_string(raw, ',') = line_text,
            [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw], NULL)
                AS fields
    FROM item_export_lines),
wanted AS (
    SELECT file_name, fields AS header,
        ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
            'freight_value'] AS names
    FROM split WHERE line_no = 1),
judged AS (
    SELECT file_name, line_no,
        [nullif(nullif(fields[list_position(header, name)], ''), 'NaN') FOR name IN names] AS v,
        CASE
            WHEN header IS NULL OR list_sort([h FOR h IN header IF h IN names]) != list_sort(names)
                THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN NOT regexp_full_match(v[2], '[0-9]+') OR try_cast(v[2] AS DOUBLE) > 32767
                OR v[5] IS DISTINCT FROM strftime(try_cast(v[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                OR NOT regexp_full_match(v[6], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                OR NOT regexp_full_match(v[7], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_value'
            ELSE 'ok' END AS status
    FROM split LEFT JOIN wanted USING (file_name) WHERE line_no != 1 AND line_text != '')
SELECT file_name, line_no, status, item[1] AS order_id, item[2]::SMALLINT AS order_item_id,
    item[3] AS product_id, item[4] AS seller_id, item[5]::TIMESTAMP AS shipping_limit_date,
    item[6]::DECIMAL(18, 2) AS price, item[7]::DECIMAL(18, 2) AS freight_value
FROM (SELECT *, if(status = 'ok', v, NULL) AS item FROM judged)
