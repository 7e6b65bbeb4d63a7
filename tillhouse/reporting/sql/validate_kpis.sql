-- uses: sales
SELECT coalesce(sum(amount), 0) AS total_revenue,
    coalesce(avg(amount), 0)::DOUBLE AS avg_order_value,
    count(DISTINCT customer_id) FILTER (
        customer_id IN (SELECT customer_id FROM dim_customer WHERE segment = 'At Risk')
    ) AS customers_at_risk,
    count(DISTINCT customer_id) FILTER (segment = 'At Risk') AS customers_at_risk_now
FROM sales
