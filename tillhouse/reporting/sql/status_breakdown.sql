WITH cells AS (
    SELECT coalesce(manager, 'Unknown') AS manager,
        coalesce(product_name, 'Unknown') AS product_name, transaction_status,
        count(*) AS transactions, sum(quantity::DECIMAL(20, 2) * price) AS amount
    FROM fact_transactions
    LEFT JOIN dim_branch USING (branch_id)
    LEFT JOIN dim_product USING (product_id)
    GROUP BY 1, 2, 3
)
SELECT *,
    transactions / sum(transactions) OVER (PARTITION BY manager, product_name) AS status_share,
    (rank() OVER (PARTITION BY transaction_status ORDER BY transactions DESC))::INT AS status_rank
FROM cells
