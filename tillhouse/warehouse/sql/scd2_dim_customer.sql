-- uses: opened_versions
SELECT d.* REPLACE (
    if(is_current, coalesce(superseded_at, valid_to), valid_to) AS valid_to,
    is_current AND superseded_at IS NULL AS is_current)
FROM dim_customer d
LEFT JOIN (SELECT customer_id, min(valid_from) AS superseded_at FROM opened_versions GROUP BY 1)
    USING (customer_id)
UNION ALL
SELECT * FROM opened_versions
