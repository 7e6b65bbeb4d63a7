-- uses: current_customers
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS priority,
    segment, city, branch, recency, monetary,
    CASE WHEN recency > 90 THEN 'critical' WHEN recency >= 30 THEN 'warning' END AS severity
FROM current_customers
WHERE segment IN ('At Risk', 'Sleeping')
