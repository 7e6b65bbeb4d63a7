-- uses: sales
WITH named AS (
    SELECT coalesce(manager, 'Unknown') AS manager, coalesce(branch, 'Unknown') AS branch,
        coalesce(city, 'Unknown') AS city, product_name, customer_id, amount
    FROM sales
)
SELECT (3 - grouping(manager) - grouping(branch) - grouping(product_name))::INT AS depth,
    manager, branch, city, product_name, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers
FROM named
GROUP BY GROUPING SETS ((), (manager), (manager, branch, city),
                        (manager, branch, city, product_name))
HAVING count(*) > 0
