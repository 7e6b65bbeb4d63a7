-- uses: date_readings, load_file_rows
-- The warehouse's cleaning of each source: staged loads, the feed as one load, and load files.
WITH offered AS (
    SELECT 'stage' AS source, * FROM stage_transactions
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT load_file AS source, src_seq, transaction_id, transaction_date, customer_id,
        product_name, quantity::VARCHAR AS quantity, price::VARCHAR AS price, payment_method,
        transaction_status
    FROM load_file_rows
), kept AS (
    SELECT *, lower(trim(product_name, ' ')) AS spelling,
        coalesce(MAP {'h': 'Headphones', 's': 'Smartphone', 'c': 'Coffee Machine', 't': 'Tablet',
                      'l': 'Laptop'}[spelling[1:1]],
                 if(spelling LIKE 'phone%', 'Smartphone', 'Other')) AS product,
        lower(replace(payment_method, ' ', '')) AS method,
        try_cast(regexp_replace(quantity, '[^0-9.-]', '', 'g') AS DECIMAL(10, 2)) AS units,
        (try_cast(regexp_replace(price, '[^0-9.-]', '', 'g') AS DECIMAL(12, 2)) * 100)::BIGINT
            AS cents
    FROM offered JOIN date_readings ON transaction_date = date_text
    WHERE parsed_at IS NOT NULL AND trim(transaction_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY source, loaded_at, trim(transaction_id, ' '))
)
SELECT source, loaded_at, trim(transaction_id, ' ') AS transaction_id, src_seq,
    parsed_at AS transaction_date, trim(customer_id, ' ') AS customer_id, product AS product_name,
    if(units > 0, units, 1)::DECIMAL(10, 2) AS quantity,
    (coalesce(if(cents > 0, cents, NULL),
        floor(median(cents) FILTER (cents > 0) OVER (PARTITION BY source, loaded_at, product)
            + 0.5), 0)::BIGINT * 0.01)::DECIMAL(12, 2) AS price,
    CASE WHEN method SIMILAR TO 'credit_?card' THEN 'Credit Card'
        WHEN contains(method, 'paypal') THEN 'PayPal'
        WHEN contains(method, 'cash') THEN 'Cash' END AS payment_method,
    coalesce(MAP {'completed': 'Completed', 'complete': 'Completed', 'pending': 'Pending',
                  'failed': 'Failed'}[lower(trim(transaction_status, ' '))], 'Not specified')
        AS transaction_status,
    trim(COLUMNS(['branch', 'city', 'country', 'region', 'department', 'manager']), ' '), lat, lon,
    coalesce(units > 0, false) AS has_quantity, coalesce(cents > 0, false) AS has_price
FROM kept
