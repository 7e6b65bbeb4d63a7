-- uses: clean_transactions
SELECT product_name, 'Total Revenue (Millions $)' AS metric,
    coalesce(sum(total_amount), 0)::DOUBLE / 1000000 AS value
FROM clean_transactions GROUP BY product_name
UNION ALL
SELECT product_name, 'Total Quantity (Thousands Units)', coalesce(sum(quantity), 0)::DOUBLE / 1000
FROM clean_transactions GROUP BY product_name
