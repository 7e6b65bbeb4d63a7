-- uses: prepare_facts
WITH kept AS (
    FROM (FROM fact_transactions UNION ALL BY NAME FROM prepare_facts)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at NULLS FIRST) = 1
)
SELECT o.loaded_at, transaction_id, k.loaded_at AS kept_loaded_at,
    concat_ws(',', if(o.transaction_date <> k.transaction_date, 'transaction_date', NULL),
        if(o.quantity <> k.quantity, 'quantity', NULL), if(o.price <> k.price, 'price', NULL),
        if(o.transaction_status <> k.transaction_status, 'transaction_status', NULL))
        AS differing_fields,
    k.transaction_status AS kept_status, o.transaction_status AS offered_status,
    (o.quantity::DECIMAL(20, 2) * o.price - k.quantity::DECIMAL(20, 2) * k.price)::DECIMAL(38, 4)
        AS amount_change
FROM prepare_facts o JOIN kept k USING (transaction_id)
WHERE differing_fields <> ''
