-- uses: feed_cells, feed_numbers, feed_labels, parse_mixed_dates
-- The rows of both load files, without their drawn branches.
WITH typed AS (
    SELECT src_seq, row_number() OVER (ORDER BY parsed_at, src_seq) AS position,
        transaction_id, transaction_date, customer_id, product_label AS product_name, n.quantity,
        abs(try_cast(regexp_replace(c.price, '[^0-9.-]', '', 'g') AS DECIMAL(12, 2))) AS price,
        payment_method, transaction_status
    FROM feed_cells c
    JOIN feed_numbers n USING (src_seq)
    JOIN feed_labels USING (src_seq)
    JOIN parse_mixed_dates USING (src_seq)
    WHERE parsed_at IS NOT NULL
)
SELECT src_seq, if(position <= count(*) OVER () * 9 // 10, 'initial', 'delta') AS load_file,
    * EXCLUDE src_seq,
    (quantity::DECIMAL(20, 2) * price)::DECIMAL(22, 4) AS total_amount,
    CASE WHEN total_amount > 1000 THEN 'High' WHEN total_amount > 100 THEN 'Medium' ELSE 'Low' END
        AS value_tier
FROM typed
