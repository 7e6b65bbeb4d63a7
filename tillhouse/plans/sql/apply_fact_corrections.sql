-- uses: loaded_facts, warehouse_rules
WITH compared AS (
    SELECT transaction_id, c.loaded_at AS corrected_at,
        f.quantity AS old_quantity, if(has_quantity, c.quantity, f.quantity) AS new_quantity,
        f.price AS old_price, if(has_price, c.price, f.price) AS new_price,
        f.transaction_status AS old_status,
        coalesce(nullif(c.transaction_status, 'Not specified'), old_status) AS new_status,
        is_linked AND old_status = 'Completed' AS was_sale,
        is_linked AND new_status = 'Completed' AS is_sale
    FROM loaded_facts f JOIN warehouse_rules c USING (transaction_id)
    WHERE source = 'stage' AND c.transaction_date::DATE = f.transaction_date::DATE
    QUALIFY c.loaded_at = max(c.loaded_at) OVER (PARTITION BY transaction_id)
)
SELECT * EXCLUDE (was_sale, is_sale),
    CASE WHEN was_sale AND is_sale THEN 'restated' WHEN is_sale THEN 'added'
        WHEN was_sale THEN 'removed' ELSE 'none' END AS mart_change,
    (if(is_sale, new_quantity::DECIMAL(20, 2) * new_price, 0)
        - if(was_sale, old_quantity::DECIMAL(20, 2) * old_price, 0))::DECIMAL(38, 4)
        AS revenue_change
FROM compared
WHERE (old_quantity, old_price, old_status) <> (new_quantity, new_price, new_status)
