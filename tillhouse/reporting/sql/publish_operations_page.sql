-- uses: visible_sales, current_customers
WITH things AS (
    SELECT 'customer' AS kind, customer_id AS id, city, branch, segment, recency AS days,
        monetary::DECIMAL(38, 4) AS worth
    FROM current_customers
    UNION ALL
    SELECT transaction_status, transaction_id, b.city, b.branch, c.segment,
        (SELECT max(transaction_date) FROM fact_transactions)::DATE - transaction_date::DATE,
        quantity::DECIMAL(20, 2) * price
    FROM fact_transactions
    LEFT JOIN dim_branch b USING (branch_id)
    LEFT JOIN dim_customer v USING (customer_sk)
    LEFT JOIN current_customers c ON c.customer_id = v.customer_id
    WHERE transaction_status IN ('Pending', 'Failed')
), seen AS (
    SELECT DISTINCT user_name, t.*,
        CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            WHEN days > 90 THEN '90+' ELSE 'unknown' END AS age_group
    FROM access_grants g JOIN things t ON role_name = 'Director'
        OR role_name = 'Operations Manager' AND coalesce(g.city, g.branch) IS NOT NULL
        AND (g.city IS NULL OR g.city = t.city) AND (g.branch IS NULL OR g.branch = t.branch)
        AND segment IN ('Sleeping', 'At Risk')
), accounts AS (
    FROM seen LEFT JOIN (
        SELECT user_name, customer_id AS id, sum(amount) AS revenue FROM visible_sales GROUP BY ALL
    ) USING (user_name, id)
    WHERE kind = 'customer'
), entries AS (
    SELECT user_name, 'funnel' AS visual, segment AS item, age_group AS detail, worth, days,
        NULL::BIGINT AS priority
    FROM accounts
    UNION ALL
    SELECT user_name, 'action_list', id,
        CASE WHEN days > 90 THEN 'critical' WHEN days >= 30 THEN 'warning' END, worth, days,
        row_number() OVER (PARTITION BY user_name ORDER BY worth DESC NULLS LAST, id)
    FROM accounts WHERE segment IN ('Sleeping', 'At Risk')
    UNION ALL
    SELECT user_name, 'overdue', city, NULL, revenue, days, NULL FROM accounts WHERE days > 90
    UNION ALL
    SELECT user_name, 'at_risk', city, NULL, revenue, days, NULL FROM accounts
    WHERE segment = 'At Risk' AND revenue IS NOT NULL
    UNION ALL
    SELECT user_name, kind, coalesce(branch, 'Unknown'), age_group, worth, days, NULL FROM seen
    WHERE kind <> 'customer'
)
SELECT user_name, visual, item, detail, count(*) AS members, coalesce(sum(worth), 0) AS amount,
    avg(days) AS avg_days, max(priority) AS priority
FROM entries
GROUP BY ALL
