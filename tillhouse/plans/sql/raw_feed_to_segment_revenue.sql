-- uses: warehouse_rules, rfm_segmentation
WITH facts AS (
    FROM warehouse_rules WHERE source IN ('initial', 'delta')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source = 'delta') = 1
), customers AS (
    SELECT trim(r.customer_id, ' ') AS customer_id, segment,
        ['Low', 'Medium', 'High'][m_score] AS value_tier
    FROM rfm_segmentation r
    QUALIFY r.customer_id = min(r.customer_id) OVER (PARTITION BY trim(r.customer_id, ' '))
)
SELECT segment, value_tier, count(DISTINCT customer_id) AS buyers, count(*) AS orders,
    sum(quantity::DECIMAL(20, 2) * price) AS revenue
FROM facts JOIN customers USING (customer_id)
WHERE transaction_status = 'Completed'
GROUP BY segment, value_tier
