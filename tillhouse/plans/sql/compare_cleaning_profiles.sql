-- uses: clean_transactions, load_file_rows, warehouse_rules
WITH cleaned AS (
    SELECT 'analysis' AS profile, product_name, quantity, total_amount FROM clean_transactions
    UNION ALL SELECT 'load_file', product_name, quantity, total_amount FROM load_file_rows
    UNION ALL SELECT 'warehouse', product_name, quantity, quantity::DECIMAL(20, 2) * price
    FROM warehouse_rules WHERE source = 'feed'
)
SELECT profile, product_name, count(*) AS row_count,
    count(*) - count(total_amount) AS no_amount_rows, coalesce(sum(quantity), 0) AS units,
    coalesce(sum(total_amount), 0) AS amount
FROM cleaned
GROUP BY profile, product_name
