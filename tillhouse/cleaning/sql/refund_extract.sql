-- uses: type_transactions
SELECT src_seq, transaction_id, transaction_date, customer_id, product_name, quantity, price,
    (quantity::DECIMAL(20, 2) * price)::DECIMAL(22, 4) AS refund_value,
    customer_id IS NOT NULL AND src_seq = min(src_seq) OVER (PARTITION BY transaction_id)
        AS survives_cleaning
FROM type_transactions
QUALIFY is_refund = 1
