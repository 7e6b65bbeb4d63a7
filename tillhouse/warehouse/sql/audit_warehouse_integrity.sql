WITH versions AS (
    SELECT *, lag(customer_sk) OVER history AS previous_sk,
        lag(valid_to) OVER history AS previous_end
    FROM dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_sk)
), customers AS (
    SELECT count(*) FILTER (is_current) AS currents FROM dim_customer GROUP BY customer_id
)
SELECT 'null_customer' AS rule, count(*) - count(customer_sk) AS violations FROM fact_transactions
UNION ALL SELECT 'null_branch', count(*) - count(branch_id) FROM fact_transactions
UNION ALL SELECT 'orphan_customer', count(customer_sk)
    FROM fact_transactions ANTI JOIN dim_customer USING (customer_sk)
UNION ALL SELECT 'orphan_product', count(product_id)
    FROM fact_transactions ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'orphan_branch', count(branch_id)
    FROM fact_transactions ANTI JOIN dim_branch USING (branch_id)
UNION ALL SELECT 'repeated_place',
    count(*) - count(DISTINCT [branch, city, country, region, department, manager]) FROM dim_branch
UNION ALL SELECT 'several_current', count(*) FROM customers WHERE currents > 1
UNION ALL SELECT 'no_current', count(*) FROM customers WHERE currents = 0
UNION ALL SELECT 'flag_mismatch', count(*) FROM versions WHERE is_current = (valid_to IS NOT NULL)
UNION ALL SELECT 'overlap', count(previous_sk) FROM versions
    WHERE previous_end IS NULL OR previous_end > valid_from
UNION ALL SELECT 'gap', count(*) FROM versions WHERE previous_end < valid_from
