-- uses: standardize_labels
-- The standard labels of each raw row.
SELECT src_seq, p.label AS product_label, s.label AS status_label, m.label AS payment_label
FROM raw_transactions
JOIN standardize_labels p
    ON p.field = 'product_name' AND p.raw_value IS NOT DISTINCT FROM product_name
JOIN standardize_labels s
    ON s.field = 'transaction_status' AND s.raw_value IS NOT DISTINCT FROM transaction_status
JOIN standardize_labels m
    ON m.field = 'payment_method' AND m.raw_value IS NOT DISTINCT FROM payment_method
