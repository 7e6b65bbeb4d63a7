-- uses: loaded_facts, late_customer_facts, opened_versions
SELECT transaction_id, f.loaded_at, transaction_status,
    coalesce(f.customer_id, o.customer_id) AS customer_id,
    coalesce(f.value_tier, o.value_tier) AS value_tier,
    coalesce(f.valid_from, o.valid_from) AS valid_from,
    o.customer_sk IS NOT NULL AS relinked,
    transaction_status = 'Completed' AND (is_linked OR relinked) AS in_mart,
    if(in_mart, try_cast(round(quantity::DECIMAL(20, 2) * price, 2) AS DECIMAL(14, 2)), NULL)
        AS total_amount
FROM loaded_facts f
LEFT JOIN late_customer_facts l USING (transaction_id)
LEFT JOIN opened_versions o ON o.customer_id = l.customer_id AND o.valid_from = customer_arrived_at
