-- uses: type_transactions, clean_transactions
WITH unique_rows AS (
    SELECT min(src_seq) AS src_seq, * EXCLUDE src_seq FROM type_transactions GROUP BY ALL
), unique_ids AS (
    SELECT * FROM unique_rows QUALIFY src_seq = min(src_seq) OVER (PARTITION BY transaction_id)
)
SELECT (SELECT count(*) FROM type_transactions) AS raw_rows,
    (SELECT count(*) FROM type_transactions) - (SELECT count(*) FROM unique_rows) AS duplicate_rows,
    (SELECT count(*) FROM unique_rows) - (SELECT count(*) FROM unique_ids) AS repeated_id_rows,
    (SELECT count(*) FROM unique_ids WHERE customer_id IS NULL) AS no_customer_rows,
    count(*) AS clean_rows,
    count(*) FILTER (t.price IS NULL AND c.price IS NOT NULL) AS filled_prices,
    count(*) FILTER (c.is_refund = 1) AS refund_rows,
    count(*) FILTER (c.transaction_date IS NULL) AS undated_rows,
    count(*) FILTER (total_amount IS NULL) AS no_amount_rows,
    count(*) FILTER (c.transaction_date IS NOT NULL AND total_amount IS NOT NULL) AS exported_rows
FROM clean_transactions c JOIN type_transactions t USING (src_seq)
