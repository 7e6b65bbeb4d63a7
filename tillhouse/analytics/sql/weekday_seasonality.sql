-- uses: clean_transactions
WITH cells AS (
    SELECT month(transaction_date)::INT AS month, day_of_week, count(*) AS transactions,
        count(DISTINCT transaction_date::DATE) AS trading_days,
        coalesce(sum(total_amount), 0) AS revenue
    FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT *, revenue::DOUBLE / trading_days AS revenue_per_day,
    revenue_per_day / nullif((sum(revenue) OVER ())::DOUBLE / sum(trading_days) OVER (), 0)
        AS season_index
FROM cells
