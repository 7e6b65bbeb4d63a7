WITH one_per_start AS (
    FROM dim_customer
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, valid_from)
), steps AS (
    SELECT strftime(valid_from, '%Y-%m') AS month, lag(value_tier) OVER history AS from_tier,
        value_tier AS to_tier, valid_from::DATE - (lag(valid_from) OVER history)::DATE AS stay
    FROM one_per_start
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT month, from_tier, to_tier, count(*) AS moves, avg(stay) AS avg_days_before,
    count(*) / sum(count(*)) OVER (PARTITION BY month, from_tier) AS share_of_leavers
FROM steps
WHERE stay IS NOT NULL AND from_tier IS DISTINCT FROM to_tier
GROUP BY month, from_tier, to_tier
