-- uses: sales
WITH active AS (
    SELECT customer_id, date_trunc('month', day) AS m, min(m) OVER (PARTITION BY customer_id) AS m0
    FROM sales GROUP BY 1, 2
), flows AS (
    FROM active FULL JOIN (SELECT customer_id, m + INTERVAL 1 MONTH AS m, true AS was FROM active)
        USING (customer_id, m)
), months AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM active
)
SELECT strftime(m, '%Y-%m') AS month, count(m0) AS active_buyers,
    count(*) FILTER (m = m0) AS new_buyers, count(m0) FILTER (was) AS retained_buyers,
    count(*) FILTER (m > m0 AND was IS NULL) AS returning_buyers,
    count(was) FILTER (m0 IS NULL) AS lapsed_buyers
FROM months LEFT JOIN flows USING (m)
GROUP BY m
