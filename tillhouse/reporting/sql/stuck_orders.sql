WITH aged AS (
    SELECT *, (max(transaction_date) OVER ())::DATE - transaction_date::DATE AS age
    FROM fact_transactions
)
SELECT coalesce(manager, 'Unknown') AS manager, coalesce(b.branch, 'Unknown') AS branch,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
        ELSE '90+' END AS age_group,
    count(*) AS orders, sum(quantity::DECIMAL(20, 2) * price) AS amount,
    max(age)::INT AS max_age_days,
    first(transaction_id ORDER BY transaction_date, transaction_id) AS oldest_transaction_id
FROM aged LEFT JOIN dim_branch b USING (branch_id)
WHERE transaction_status = 'Pending'
GROUP BY 1, 2, 3
