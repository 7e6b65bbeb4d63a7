WITH counted AS (
    SELECT field, raw_value, count(*) AS row_count,
        CASE WHEN raw_value NOT IN ('', 'nan', 'NaN', 'NAN', 'None', '<NA>')
            THEN regexp_replace(lower(raw_value), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        END AS t
    FROM raw_transactions UNPIVOT INCLUDE NULLS
        (raw_value FOR field IN (product_name, transaction_status, payment_method))
    GROUP BY field, raw_value
)
SELECT field, raw_value,
    CASE field
        WHEN 'product_name' THEN CASE
            WHEN t LIKE 'h%' OR t LIKE 'ear%' THEN 'Headphones'
            WHEN t LIKE 's%' OR t LIKE 'phone%' THEN 'Smartphone'
            WHEN t LIKE 'c%' THEN 'Coffee Machine'
            WHEN t LIKE 't%' THEN 'Tablet'
            WHEN t LIKE 'l%' THEN 'Laptop'
            ELSE 'Other' END
        WHEN 'transaction_status' THEN coalesce(
            MAP {'completed': 'Completed', 'complete': 'Completed', 'pending': 'Pending',
                 'failed': 'Failed'}[t], 'Not specified')
        ELSE upper(t[1:1]) || regexp_replace(t[2:], '[\s\v\x85\pZ]', '', 'g')
    END AS label,
    row_count,
    row_number() OVER (PARTITION BY field ORDER BY row_count DESC, raw_value NULLS FIRST)
        AS frequency_rank
FROM counted
