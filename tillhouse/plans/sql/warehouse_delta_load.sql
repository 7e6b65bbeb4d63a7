-- uses: new_facts, scd2_dim_customer
WITH facts AS (
    SELECT transaction_id, NULL::TIMESTAMP AS loaded_at, transaction_date, stored.customer_sk,
        product_name, b.branch, manager, quantity, price, payment_method, transaction_status
    FROM fact_transactions
    LEFT JOIN dim_customer stored USING (customer_sk)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_branch b USING (branch_id)
    UNION ALL
    SELECT transaction_id, loaded_at, transaction_date, customer_sk, product_name,
        if(branch || city || country || region || department || manager IS NULL, NULL, branch),
        if(branch || city || country || region || department || manager IS NULL, NULL, manager),
        quantity, price, payment_method, transaction_status
    FROM new_facts
)
SELECT transaction_id, loaded_at, transaction_date, customer_id, value_tier, valid_from,
    product_name, facts.branch, manager, quantity, price, payment_method, transaction_status
FROM facts LEFT JOIN scd2_dim_customer USING (customer_sk)
