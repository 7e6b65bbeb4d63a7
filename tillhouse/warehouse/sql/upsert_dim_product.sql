-- uses: prepare_facts
WITH offers AS (
    SELECT product_name, loaded_at, min(loaded_at) OVER (PARTITION BY product_name) AS first_load,
        ((sum(price) * 200)::HUGEINT + count(*)) // (2 * count(*)) AS mean_cents
    FROM prepare_facts GROUP BY product_name, loaded_at
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_name)
)
SELECT product_name,
    coalesce(d.product_id, greatest(max(d.product_id) OVER (), 0) + row_number() OVER (
        PARTITION BY d.product_id IS NULL ORDER BY first_load, product_name)) AS product_id,
    coalesce(mean_cents::BIGINT * 0.01, d.base_price)::DECIMAL(12, 2) AS base_price,
    if(d.product_id IS NULL, 'inserted', if(loaded_at IS NULL, 'kept', 'updated')) AS action,
    loaded_at AS priced_at
FROM dim_product d FULL JOIN offers USING (product_name)
