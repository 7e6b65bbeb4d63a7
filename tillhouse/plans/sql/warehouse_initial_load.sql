-- uses: prepare_facts, type_rfm_snapshots
WITH facts AS (
    FROM prepare_facts WHERE loaded_at = (SELECT min(loaded_at) FROM stage_transactions)
), customers AS (
    SELECT *, row_number() OVER (PARTITION BY loaded_at ORDER BY customer_id) AS customer_sk
    FROM type_rfm_snapshots
), products AS (
    SELECT product_name, row_number() OVER (ORDER BY product_name) AS product_id,
        ((((sum(price) * 200)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.01)
            ::DECIMAL(12, 2) AS base_price
    FROM facts GROUP BY product_name
), places AS (
    SELECT *, row_number() OVER (ORDER BY branch, city NULLS FIRST, country NULLS FIRST,
        region NULLS FIRST, department NULLS FIRST, manager NULLS FIRST) AS branch_id
    FROM (SELECT DISTINCT branch, city, country, region, department, manager FROM facts)
    WHERE branch IS NOT NULL
)
SELECT transaction_id, transaction_date, customer_sk, product_id, branch_id, customer_id,
    value_tier, segment, loaded_at AS valid_from, product_name, base_price, quantity, price,
    try_cast(round(quantity::DECIMAL(20, 2) * price, 2) AS DECIMAL(14, 2)) AS total_amount,
    payment_method, places.branch, places.city, places.manager
FROM facts
JOIN customers USING (loaded_at, customer_id)
JOIN products USING (product_name)
LEFT JOIN places USING (branch, city, country, region, department, manager)
WHERE transaction_status = 'Completed'
