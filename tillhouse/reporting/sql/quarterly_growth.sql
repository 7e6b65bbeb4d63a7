-- uses: sales
WITH quarters AS (
    SELECT grouping(city) = 1 AS is_total, city, year, quarter, sum(amount) AS revenue
    FROM sales GROUP BY year, quarter, ROLLUP (city)
)
SELECT q.*, p.revenue AS previous_revenue,
    q.revenue::DOUBLE / nullif(p.revenue, 0) - 1 AS qoq_growth
FROM quarters q LEFT JOIN quarters p
    ON q.is_total = p.is_total AND q.city IS NOT DISTINCT FROM p.city
    AND q.year * 4 + q.quarter = p.year * 4 + p.quarter + 1
