-- uses: buyer_revenue
SELECT *, row_number() OVER by_revenue AS revenue_rank,
    sum(revenue) OVER by_revenue AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share,
    revenue_rank / count(*) OVER () AS buyer_share
FROM buyer_revenue
WINDOW by_revenue AS (ORDER BY revenue DESC, customer_id)
