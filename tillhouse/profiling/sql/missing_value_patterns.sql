-- uses: type_transactions
WITH patterns AS (
    SELECT [name FOR name IN [
        if(transaction_id IS NULL, 'transaction_id', NULL),
        if(transaction_date IS NULL, 'transaction_date', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(product_name IS NULL, 'product_name', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(price IS NULL, 'price', NULL),
        if(payment_method IS NULL, 'payment_method', NULL),
        if(transaction_status IS NULL, 'transaction_status', NULL)
    ] IF name IS NOT NULL] AS names
    FROM type_transactions
)
SELECT coalesce(array_to_string(names, ','), '') AS missing_fields, len(names)::INT AS field_count,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM patterns
GROUP BY names
