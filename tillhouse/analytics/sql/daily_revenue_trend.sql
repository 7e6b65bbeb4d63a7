-- uses: clean_transactions
WITH days AS (
    SELECT transaction_date::DATE AS day, coalesce(sum(total_amount), 0) AS revenue
    FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT *, (avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING))::DOUBLE AS smoothed_revenue,
    revenue::DOUBLE / 1000 AS revenue_k, smoothed_revenue / 1000 AS smoothed_revenue_k
FROM days
