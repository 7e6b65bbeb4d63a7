-- uses: type_rfm_snapshots, prepare_facts, current_customers
-- The customer versions that the waiting loads open.
WITH changes AS (
    SELECT s.*, [c.region, c.branch, c.department, c.city, c.country] AS stored_place
    FROM type_rfm_snapshots s LEFT JOIN current_customers c USING (customer_id)
    QUALIFY [s.value_tier] IS DISTINCT FROM coalesce(
        lag([s.value_tier]) OVER (PARTITION BY customer_id ORDER BY loaded_at),
        if(c.customer_sk IS NULL, NULL, [c.value_tier]))
), last_seen AS (
    SELECT loaded_at, customer_id, last([region, branch, department, city, country]
        ORDER BY transaction_date, transaction_id) AS seen_place
    FROM prepare_facts GROUP BY ALL
), placed AS (
    SELECT *, coalesce(last_value(seen_place IGNORE NULLS) OVER history, stored_place) AS place,
        lead(loaded_at) OVER history AS valid_to
    FROM changes LEFT JOIN last_seen USING (loaded_at, customer_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT greatest((SELECT max(customer_sk) FROM dim_customer), 0)
        + row_number() OVER (ORDER BY loaded_at, customer_id) AS customer_sk,
    customer_id, recency, frequency, monetary, value_tier, r_score, f_score, m_score, rfm_score,
    segment, place[1] AS region, place[2] AS branch, place[3] AS department, place[4] AS city,
    place[5] AS country, loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM placed
