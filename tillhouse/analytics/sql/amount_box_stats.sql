-- uses: clean_transactions
WITH fenced AS (
    -- In ten-thousandths the quartiles and fences are exact, even in floating point.
    SELECT product_name, total_amount, (total_amount * 10000)::HUGEINT::DOUBLE AS units,
        quantile_cont(units, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_name) AS q,
        units BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM clean_transactions WHERE total_amount IS NOT NULL
)
SELECT product_name, count(*) AS row_count,
    q[1] / 10000 AS q1, q[2] / 10000 AS median_amount, q[3] / 10000 AS q3,
    min(total_amount) FILTER (inside) AS lower_whisker,
    max(total_amount) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY product_name, q
