-- uses: current_customers, buyer_revenue
SELECT grouping(city) = 1 AS is_total, city, count(*) AS customers,
    count(revenue) FILTER (segment = 'At Risk') AS at_risk_customers,
    count(*) FILTER (recency > 90) AS overdue_customers,
    avg(recency) FILTER (recency > 90) AS avg_days_inactive,
    coalesce(sum(revenue) FILTER (recency > 90), 0) AS at_risk_revenue
FROM current_customers LEFT JOIN buyer_revenue USING (customer_id)
GROUP BY ROLLUP (city)
