WITH cells AS (
    SELECT column_name, v, count(v) OVER (PARTITION BY column_name, v) AS uses
    FROM raw_transactions UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE src_seq)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
    min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
    avg(length(v)) AS mean_length, min(v) AS min_value, max(v) AS max_value,
    first(v ORDER BY uses DESC, v) AS top_value, max(uses) AS top_count
FROM cells
GROUP BY column_name
