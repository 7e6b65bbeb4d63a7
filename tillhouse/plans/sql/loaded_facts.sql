-- uses: new_facts, scd2_dim_customer
-- All facts after the waiting loads, with what they point to. A sale needs status and `is_linked`.
WITH facts AS (
    SELECT transaction_id, NULL::TIMESTAMP AS loaded_at, transaction_date, stored.customer_sk,
        product_name, quantity, price, transaction_status,
        [b.branch, b.city, b.country, b.region, b.department, b.manager] AS place
    FROM fact_transactions
    LEFT JOIN dim_customer stored USING (customer_sk)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_branch b USING (branch_id)
    UNION ALL
    SELECT transaction_id, loaded_at, transaction_date, customer_sk, product_name, quantity, price,
        transaction_status, if(branch || city || country || region || department || manager IS NULL,
            NULL, [branch, city, country, region, department, manager])
    FROM new_facts
)
SELECT facts.*, customer_id, value_tier, valid_from,
    customer_id IS NOT NULL AND product_name IS NOT NULL AS is_linked
FROM facts LEFT JOIN scd2_dim_customer USING (customer_sk)
