-- uses: sales
WITH visible AS (
    SELECT DISTINCT user_name, transaction_id, customer_id, amount
    FROM access_grants g LEFT JOIN sales s ON role_name = 'Director'
        OR role_name = 'Operations Manager' AND coalesce(g.city, g.branch) IS NOT NULL
        AND (g.city IS NULL OR g.city = s.city) AND (g.branch IS NULL OR g.branch = s.branch)
        AND segment IN ('Sleeping', 'At Risk')
)
SELECT user_name, coalesce(sum(amount), 0) AS revenue, count(amount) AS orders,
    count(DISTINCT customer_id) AS buyers, coalesce(avg(amount), 0)::DOUBLE AS avg_order_value
FROM visible
GROUP BY user_name
