-- uses: type_rfm_snapshots
WITH openings AS (
    FROM type_rfm_snapshots
    QUALIFY [value_tier] IS DISTINCT FROM
        lag([value_tier]) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, value_tier, segment, recency,
    monetary, loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY loaded_at)
