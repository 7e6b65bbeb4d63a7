-- uses: loaded_facts
SELECT strftime(transaction_date, '%Y-%m') AS month, value_tier, product_name,
    place[1] AS branch, place[2] AS city, place[3] AS country, place[4] AS region,
    place[5] AS department, place[6] AS manager,
    count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(quantity) AS units,
    sum(quantity::DECIMAL(20, 2) * price) AS revenue, max(loaded_at) AS updated_at
FROM loaded_facts
WHERE is_linked AND transaction_status = 'Completed'
GROUP BY ALL
