-- uses: clean_transactions
-- The dated cleaned rows with their customer's cohort.
SELECT *, strftime(transaction_date, '%Y-%m') AS transaction_month,
    strftime(min(transaction_date) OVER customer, '%Y-%m') AS cohort_month,
    date_diff('month', min(transaction_date) OVER customer, transaction_date)::INT AS cohort_index
FROM clean_transactions
WHERE transaction_date IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
