-- uses: feed_cells, feed_numbers, parse_mixed_dates
SELECT src_seq, transaction_id,
    CASE WHEN layout LIKE 'iso%' AND c.transaction_date NOT LIKE '%T%' THEN parsed_at END
        AS transaction_date,
    customer_id, product_name,
    if(n.quantity <= 0, 1, n.quantity)::DECIMAL(10, 2) AS quantity,
    nullif(abs(n.price), 0) AS price,
    payment_method, transaction_status,
    if(n.price < 0, 1, 0) AS is_refund,
    if(abs(n.price) > 500, 'High', 'Standard') AS price_category
FROM feed_cells c JOIN feed_numbers n USING (src_seq) JOIN parse_mixed_dates USING (src_seq)
