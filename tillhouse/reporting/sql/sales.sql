-- uses: current_customers
-- One row per sale with all that reports group by.
SELECT transaction_id, transaction_date, transaction_date::DATE AS day,
    year(day)::INT AS year, quarter(day)::INT AS quarter,
    v.customer_id, v.value_tier AS loaded_tier, c.value_tier AS current_tier, c.segment,
    product_id, product_name, b.* EXCLUDE branch_id, quantity::DECIMAL(20, 2) * price AS amount
FROM fact_transactions
JOIN dim_customer v USING (customer_sk)
JOIN dim_product USING (product_id)
LEFT JOIN dim_branch b USING (branch_id)
LEFT JOIN current_customers c ON c.customer_id = v.customer_id
WHERE transaction_status = 'Completed'
