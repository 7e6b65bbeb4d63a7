WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM dim_customer
), valid AS (
    FROM months JOIN dim_customer ON valid_from < first_day + INTERVAL 1 MONTH
        AND coalesce(valid_to, 'infinity') >= first_day + INTERVAL 1 MONTH
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY first_day, customer_id)
)
SELECT strftime(first_day, '%Y-%m') AS month, segment, value_tier, count(*) AS customers,
    coalesce(sum(monetary), 0) AS monetary
FROM valid
GROUP BY ALL
