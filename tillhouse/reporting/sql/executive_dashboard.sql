-- uses: sales
SELECT grouping(product_name, segment, region)::INT AS grouping_level, product_name, segment,
    region, sum(amount) AS total_revenue, count(*) AS total_orders,
    count(DISTINCT customer_id) AS buyers,
    total_revenue::DOUBLE / total_orders AS avg_order_value, total_revenue::DOUBLE / buyers AS arpu
FROM sales
GROUP BY CUBE (product_name, segment, region)
HAVING count(*) > 0
