-- uses: prepare_facts
SELECT transaction_id, loaded_at, src_seq, transaction_date, customer_id, product_name, quantity,
    price, payment_method, transaction_status, branch
FROM prepare_facts
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY transaction_id)
