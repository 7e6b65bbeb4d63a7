-- uses: date_readings
SELECT src_seq, parsed_at, layout
FROM raw_transactions JOIN date_readings ON transaction_date IS NOT DISTINCT FROM date_text
