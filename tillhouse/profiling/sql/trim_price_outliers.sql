-- In cents the quartiles and fences are exact, even in floating point.
WITH RECURSIVE passes AS (
    SELECT product_id, 0 AS rounds, count(*) AS facts, list((price * 100)::BIGINT) AS cents
    FROM fact_transactions GROUP BY product_id
    UNION ALL
    SELECT product_id, rounds + 1, facts,
        [c FOR c IN cents IF c BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS kept
    FROM (
        SELECT *, list_aggregate(cents, 'quantile_cont', 0.25) AS q1,
            list_aggregate(cents, 'quantile_cont', 0.75) AS q3
        FROM passes
    )
    WHERE len(kept) < len(cents)
)
SELECT product_id, rounds, len(cents) AS kept_count, facts - len(cents) AS removed_count,
    (list_min(cents) * 0.01)::DECIMAL(12, 2) AS low_price,
    (list_max(cents) * 0.01)::DECIMAL(12, 2) AS high_price,
    (round(list_median(cents))::BIGINT * 0.01)::DECIMAL(12, 2) AS imputed_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id)
