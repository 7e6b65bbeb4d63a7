-- uses: prepare_facts, opened_versions, current_customers
-- The facts that the waiting loads add, with the customer version that each points to.
WITH unseen AS (
    SELECT * FROM prepare_facts ANTI JOIN fact_transactions USING (transaction_id)
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY transaction_id)
)
SELECT u.*, coalesce(o.customer_sk, c.customer_sk) AS customer_sk
FROM unseen u
ASOF LEFT JOIN opened_versions o ON u.customer_id = o.customer_id AND u.loaded_at >= o.valid_from
LEFT JOIN current_customers c ON u.customer_id = c.customer_id
