-- uses: current_customers
WITH visible AS (
    SELECT DISTINCT user_name, c.*
    FROM access_grants g JOIN current_customers c ON role_name = 'Director'
        OR role_name = 'Operations Manager' AND coalesce(g.city, g.branch) IS NOT NULL
        AND (g.city IS NULL OR g.city = c.city) AND (g.branch IS NULL OR g.branch = c.branch)
        AND segment IN ('Sleeping', 'At Risk')
    WHERE recency > 90
)
SELECT user_name,
    (row_number() OVER (PARTITION BY user_name ORDER BY monetary DESC NULLS LAST, customer_id))::INT
        AS queue_position,
    customer_id, segment, city, branch, recency, monetary
FROM visible
QUALIFY queue_position <= 50
