SELECT transaction_date::DATE AS day, coalesce(b.branch, 'Unknown') AS branch,
    count(*) AS transactions, count(*) FILTER (transaction_status = 'Completed') AS completed,
    count(*) FILTER (transaction_status = 'Pending') AS pending,
    count(*) FILTER (transaction_status = 'Failed') AS failed,
    sum(if(transaction_status = 'Completed', quantity::DECIMAL(20, 2) * price, 0)) AS revenue
FROM fact_transactions LEFT JOIN dim_branch b USING (branch_id)
GROUP BY 1, 2
