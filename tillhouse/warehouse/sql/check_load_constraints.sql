-- uses: date_readings, score_readings
WITH cells AS (
    SELECT 'stage_transactions' AS source_table, 'transaction_id' AS key, src_seq, loaded_at,
        column_name, cell
    FROM stage_transactions UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_seq, loaded_at, lat, lon))))
    UNION ALL
    SELECT 'stage_rfm', 'customer_id', src_seq, loaded_at, column_name, cell
    FROM stage_rfm UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_seq, loaded_at))))
), read AS (
    SELECT *, coalesce(trim(cell, ' '), '') AS v, regexp_replace(v, '[^0-9.-]', '', 'g') AS digits,
        min(src_seq) OVER (PARTITION BY source_table, loaded_at, column_name, v) AS first_seq
    FROM cells
), judged AS (
    SELECT source_table, r.src_seq, r.column_name,
        r.column_name IN ('transaction_id', 'transaction_date', 'customer_id') AND v = ''
            AS required,
        r.column_name IN ('transaction_id', 'customer_id', 'segment', 'value_tier')
            AND length(v) > 50
        OR r.column_name IN ('branch', 'city', 'country', 'region', 'department', 'manager')
            AND length(v) > 100 AS too_long,
        r.column_name = key AND v <> '' AND r.src_seq > first_seq AS duplicate_key,
        r.column_name = 'transaction_date' AND layout = 'invalid' AS bad_date,
        CASE r.column_name
            WHEN 'quantity' THEN digits <> '' AND try_cast(digits AS DECIMAL(10, 2)) IS NULL
            WHEN 'price' THEN digits <> '' AND try_cast(digits AS DECIMAL(12, 2)) IS NULL
            WHEN 'monetary' THEN digits <> '' AND number IS NULL
            ELSE t IS NOT NULL AND number IS NULL
        END AS bad_number
    FROM read r
    LEFT JOIN date_readings ON cell = date_text
    LEFT JOIN score_readings s ON r.src_seq = s.src_seq AND r.column_name = s.column_name
)
SELECT source_table, src_seq, column_name, rule
FROM judged UNPIVOT (broken FOR rule IN (required, too_long, duplicate_key, bad_date, bad_number))
WHERE broken
