-- uses: new_facts, type_rfm_snapshots
SELECT transaction_id, loaded_at, customer_id,
    (SELECT min(s.loaded_at) FROM type_rfm_snapshots s
     WHERE s.customer_id = f.customer_id AND s.loaded_at > f.loaded_at) AS customer_arrived_at,
    if(transaction_status = 'Completed', quantity::DECIMAL(20, 2) * price, 0)::DECIMAL(22, 4)
        AS missed_revenue
FROM new_facts f
WHERE customer_sk IS NULL
