-- uses: type_transactions, feed_labels
WITH survivors AS (
    SELECT *, (price * 100)::BIGINT AS cents FROM type_transactions
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY transaction_id) AND customer_id IS NOT NULL
), by_product AS (
    SELECT *, coalesce(cents, CASE WHEN product_name IS NOT NULL
        THEN floor(median(cents) OVER (PARTITION BY product_name) + 0.5) END) AS filled_cents
    FROM survivors
), priced AS (
    SELECT *,
        (coalesce(filled_cents, floor(median(filled_cents) OVER () + 0.5))::BIGINT * 0.01)
            ::DECIMAL(12, 2) AS final_price,
        if(is_refund = 1, 0, quantity::DECIMAL(20, 2) * final_price)::DECIMAL(22, 4) AS total_amount
    FROM by_product
), ranked AS (
    -- An amount is at most the quantile p if its first zero-based position is at most p(n - 1).
    SELECT *, rank() OVER (ORDER BY total_amount NULLS LAST) - 1 AS below,
        count(total_amount) OVER () AS n
    FROM priced
)
SELECT src_seq, upper(transaction_id[1:1]) || lower(transaction_id[2:]) AS transaction_id,
    transaction_date, upper(customer_id[1:1]) || lower(customer_id[2:]) AS customer_id,
    product_label AS product_name, quantity, final_price AS price,
    payment_label AS payment_method, status_label AS transaction_status,
    is_refund, price_category, total_amount,
    CASE WHEN total_amount IS NULL THEN NULL WHEN 3 * below <= n - 1 THEN 'Low'
        WHEN 3 * below <= 2 * (n - 1) THEN 'Medium' ELSE 'High' END AS value_tier,
    dayname(transaction_date) AS day_of_week
FROM ranked JOIN feed_labels USING (src_seq)
