-- uses: load_file_rows
WITH marked AS (
    SELECT *, coalesce(customer_id = (
        SELECT customer_id FROM load_file_rows
        WHERE load_file = 'initial' AND customer_id IS NOT NULL ORDER BY position LIMIT 1
    ), false) AS overridden
    FROM load_file_rows WHERE load_file = 'delta'
)
SELECT src_seq, customer_id, value_tier AS former_tier,
    if(overridden, 'High', value_tier) AS value_tier, overridden
FROM marked
