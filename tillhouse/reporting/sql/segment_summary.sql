-- uses: current_customers, buyer_revenue
SELECT segment, count(*) AS customers, count(b.revenue) AS buyers,
    count(*) / sum(count(*)) OVER () AS customer_share, coalesce(sum(b.revenue), 0) AS revenue,
    coalesce(sum(b.revenue), 0)::DOUBLE / nullif(sum(sum(b.revenue)) OVER (), 0) AS revenue_share,
    coalesce(sum(b.revenue), 0)::DOUBLE / count(*) AS revenue_per_customer
FROM (SELECT DISTINCT customer_id FROM dim_customer)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN buyer_revenue b USING (customer_id)
GROUP BY segment
