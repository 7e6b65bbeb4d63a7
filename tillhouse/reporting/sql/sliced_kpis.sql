-- uses: sales
SELECT year, region, product_name, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers, revenue::DOUBLE / orders AS avg_order_value,
    revenue::DOUBLE / buyers AS arpu
FROM sales
GROUP BY year, region, product_name
