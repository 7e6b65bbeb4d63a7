-- uses: prepare_facts, insert_dim_branch, opened_versions, new_facts, sales
WITH loads AS (
    SELECT loaded_at AS t FROM stage_transactions UNION SELECT loaded_at FROM stage_rfm
), all_sales AS (
    SELECT TIMESTAMP '-infinity' AS since, amount FROM sales
    UNION ALL SELECT loaded_at, quantity::DECIMAL(20, 2) * price FROM new_facts
    WHERE transaction_status = 'Completed' AND customer_sk IS NOT NULL
)
SELECT t AS loaded_at,
    (SELECT count(*) FROM dim_product) + (SELECT count(DISTINCT product_name)
        FROM prepare_facts p ANTI JOIN dim_product USING (product_name) WHERE p.loaded_at <= t)
        AS products,
    (SELECT count(*) FROM insert_dim_branch WHERE coalesce(inserted_at, t) <= t) AS branches,
    (SELECT count(*) FROM dim_customer)
        + (SELECT count(*) FROM opened_versions WHERE valid_from <= t) AS customer_versions,
    (SELECT count(*) FROM dim_customer WHERE is_current AND customer_id NOT IN
        (SELECT customer_id FROM opened_versions WHERE valid_from <= t))
        + (SELECT count(DISTINCT customer_id) FROM opened_versions WHERE valid_from <= t)
        AS current_versions,
    (SELECT count(*) FROM fact_transactions)
        + (SELECT count(*) FROM new_facts n WHERE n.loaded_at <= t) AS facts,
    (SELECT count(*) FROM new_facts n WHERE n.loaded_at = t) AS facts_added,
    (SELECT count(*) FROM all_sales WHERE since <= t) AS mart_sales,
    (SELECT coalesce(sum(amount), 0) FROM all_sales WHERE since <= t) AS mart_revenue
FROM loads
