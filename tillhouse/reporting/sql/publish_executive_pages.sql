-- uses: visible_sales
WITH cells AS (
    SELECT user_name,
        CASE grouping(product_name, segment, year, country, manager, branch)
            WHEN 63 THEN 'total' WHEN 31 THEN 'product' WHEN 47 THEN 'segment'
            WHEN 55 THEN 'quarter' WHEN 27 THEN 'map' WHEN 61 THEN 'manager'
            WHEN 60 THEN 'branch' ELSE 'branch_product' END AS visual,
        product_name, segment, year, quarter, country, city, lat, lon, manager, branch,
        sum(amount) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS buyers
    FROM visible_sales
    WHERE product_name IN ('Laptop', 'Headphones') AND segment IN ('Champions', 'At Risk')
        AND region IN ('Northreach', 'Midvale')
    GROUP BY user_name, GROUPING SETS ((), (product_name), (segment), (year, quarter),
        (country, city, lat, lon, product_name), (manager), (manager, branch, city),
        (manager, branch, city, product_name))
)
SELECT c.*,
    revenue::DOUBLE / nullif((SELECT t.revenue FROM cells t
        WHERE t.user_name = c.user_name AND t.visual = 'total'), 0) AS share_of_selection,
    revenue::DOUBLE / nullif((SELECT sum(amount) FROM visible_sales v
        WHERE v.user_name = c.user_name), 0) AS share_of_visible,
    revenue::DOUBLE / nullif((SELECT p.revenue FROM cells p WHERE p.user_name = c.user_name
        AND p.year * 4 + p.quarter + 1 = c.year * 4 + c.quarter), 0) - 1 AS qoq_growth
FROM cells c
