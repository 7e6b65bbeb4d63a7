-- uses: clean_transactions
WITH banded AS (
    SELECT *, if(price > 1000, 'Premium', if(price > 500, 'High', 'Standard')) AS price_band
    FROM clean_transactions
)
SELECT product_name, price_band, count(*) AS transactions,
    coalesce(sum(total_amount), 0) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY product_name) AS share,
    count(*) FILTER (price_category = 'Standard' AND price_band <> 'Standard')
        AS lifted_by_imputation
FROM banded
GROUP BY product_name, price_band
