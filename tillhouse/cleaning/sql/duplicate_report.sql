SELECT trim(r.transaction_id, ' ') AS transaction_id, count(*) AS row_count,
    count(DISTINCT [transaction_date, customer_id, product_name, quantity, price, payment_method,
                    transaction_status]) AS version_count,
    min(src_seq) AS first_src_seq, max(src_seq) AS last_src_seq,
    concat_ws(',',
        if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
        if(count(DISTINCT [transaction_status]) > 1, 'transaction_status', NULL)
    ) AS differing_fields
FROM raw_transactions r
WHERE trim(r.transaction_id, ' ') NOT IN ('', 'nan', 'NaN', 'NAN', 'None', '<NA>')
GROUP BY 1
HAVING count(*) > 1
