-- uses: type_rfm_snapshots, current_customers
SELECT customer_id,
    CASE WHEN c.customer_sk IS NULL THEN 'new'
        WHEN s.src_seq IS NULL THEN 'absent'
        WHEN c.value_tier IS DISTINCT FROM s.value_tier THEN 'tier_changed'
        WHEN c.segment IS DISTINCT FROM s.segment THEN 'segment_only'
        ELSE 'unchanged' END AS change,
    c.value_tier AS old_tier, s.value_tier AS new_tier,
    c.segment AS old_segment, s.segment AS new_segment
FROM current_customers c
FULL JOIN (FROM type_rfm_snapshots WHERE loaded_at = (SELECT min(loaded_at) FROM stage_rfm)) s
    USING (customer_id)
