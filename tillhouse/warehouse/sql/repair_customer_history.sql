WITH one_per_start AS (
    FROM dim_customer
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, valid_from)
), survivors AS (
    SELECT customer_sk, customer_id, value_tier, valid_from FROM one_per_start
    QUALIFY [value_tier] IS DISTINCT FROM
        lag([value_tier]) OVER (PARTITION BY customer_id ORDER BY valid_from)
), closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM survivors
)
SELECT c.*, count(DISTINCT d.customer_sk) AS merged_versions, count(transaction_id) AS fact_count
FROM dim_customer d
ASOF JOIN closed c ON d.customer_id = c.customer_id AND d.valid_from >= c.valid_from
LEFT JOIN fact_transactions f ON f.customer_sk = d.customer_sk
GROUP BY ALL
