-- uses: sales
SELECT year, quarter, loaded_tier, current_tier, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers
FROM sales
GROUP BY ALL
