-- uses: rfm_snapshots
SELECT snapshot_year, customer_id, recency, frequency, monetary, rfm_score, segment,
    ['Low', 'Medium', 'High'][m_score] AS value_tier,
    lag(segment) OVER (PARTITION BY customer_id ORDER BY snapshot_year) AS previous_segment
FROM rfm_snapshots
