WITH delivered AS (
    SELECT 'stage_transactions' AS source_table, loaded_at,
        [transaction_id, customer_id, payment_method, transaction_status, branch, city, country,
         region, department, manager] AS ordinary,
        ordinary || [product_name, transaction_date, quantity, price] AS cells,
        coalesce(length(product_name) > 255 OR list_max([length(c) FOR c IN ordinary]) > 100
            OR greatest(length(transaction_date), length(quantity), length(price)) > 50, false)
            AS rejected
    FROM stage_transactions
    UNION ALL
    SELECT 'stage_rfm', loaded_at, NULL, [customer_id, recency, frequency, monetary, r_score,
        f_score, m_score, rfm_score, segment, value_tier], false
    FROM stage_rfm
)
SELECT source_table, loaded_at, count(*) AS delivered_rows,
    count(*) FILTER (NOT rejected) AS staged_rows, count(*) FILTER (rejected) AS rejected_rows,
    sum(if(rejected, 0, len([c FOR c IN cells IF c <> ''])))::BIGINT AS filled_cells,
    sum(if(rejected, 0, list_sum([coalesce(length(c), 0) FOR c IN cells])))::BIGINT AS text_chars
FROM delivered
GROUP BY source_table, loaded_at
