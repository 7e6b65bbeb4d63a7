WITH split AS (
    SELECT file_name, line_no, line_text,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS closed,
        CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+') THEN
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM export_lines
), headers AS (
    SELECT file_name,
        [replace(lower(regexp_replace(f, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
         FOR f IN fields] AS names
    FROM split WHERE is_header
), accepted AS (
    SELECT file_name, line_no, names,
        [if(f IN ('', 'nan', 'NaN', 'NAN', 'None', '<NA>'), NULL, f) FOR f IN fields] AS cells
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> '' AND len(fields) = len(names)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
    cells[list_position(names, 'transaction_id')] AS transaction_id,
    cells[list_position(names, 'transaction_date')] AS transaction_date,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'product_name')] AS product_name,
    cells[list_position(names, 'quantity')] AS quantity,
    cells[list_position(names, 'price')] AS price,
    cells[list_position(names, 'payment_method')] AS payment_method,
    cells[list_position(names, 'transaction_status')] AS transaction_status
FROM accepted
