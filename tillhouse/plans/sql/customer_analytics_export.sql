-- uses: cohort_rows, product_owners
SELECT src_seq, transaction_id, transaction_date, customer_id, product_name, transaction_status,
    total_amount, branch, city, country, manager, lat, lon, transaction_month, cohort_month,
    cohort_index
FROM cohort_rows JOIN product_owners USING (product_name)
WHERE total_amount IS NOT NULL
