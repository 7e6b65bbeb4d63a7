-- The feed's numbers before any repair.
WITH texts AS (
    SELECT src_seq, trim(quantity, ' ') AS q, trim(replace(price, '$', ''), ' ') AS p
    FROM raw_transactions
)
SELECT src_seq,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(q AS DECIMAL(10, 2)) END AS quantity,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(p AS DECIMAL(12, 2)) END AS price,
    (quantity::DECIMAL(20, 2) * price)::DECIMAL(22, 4) AS amount
FROM texts
