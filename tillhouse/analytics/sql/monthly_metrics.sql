-- uses: clean_transactions
WITH months AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month,
        coalesce(sum(total_amount), 0) AS total_revenue,
        count(transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_users,
        total_revenue::DOUBLE / nullif(total_transactions, 0) AS atv,
        total_revenue::DOUBLE / unique_users AS arpu
    FROM clean_transactions WHERE year(transaction_date) <> 2025 GROUP BY 1
)
SELECT *, 100 * (atv / nullif(lag(atv) OVER (ORDER BY month), 0) - 1) AS atv_mom_change,
    100 * (arpu / nullif(lag(arpu) OVER (ORDER BY month), 0) - 1) AS arpu_mom_change
FROM months
