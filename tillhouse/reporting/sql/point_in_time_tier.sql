SELECT transaction_id, v.customer_id, v.value_tier AS loaded_tier, d.customer_sk AS dated_sk,
    d.value_tier AS dated_tier,
    if(d.customer_sk IS NULL, NULL, v.value_tier IS DISTINCT FROM d.value_tier) AS tier_differs
FROM fact_transactions
JOIN dim_customer v USING (customer_sk)
LEFT JOIN dim_customer d ON d.customer_id = v.customer_id AND d.valid_from <= transaction_date
    AND transaction_date < coalesce(d.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY d.customer_sk DESC) = 1
