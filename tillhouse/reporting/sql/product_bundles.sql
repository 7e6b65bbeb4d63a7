-- uses: sales
WITH owned AS (
    SELECT customer_id, product_name, count(*) OVER (PARTITION BY product_name) AS buyers,
        (SELECT count(DISTINCT customer_id) FROM sales) AS n
    FROM sales GROUP BY customer_id, product_name
)
SELECT a.product_name AS product_a, b.product_name AS product_b, a.buyers AS buyers_a,
    b.buyers AS buyers_b, count(*) AS buyers_both, count(*) / a.n AS support,
    count(*) / a.buyers AS confidence, count(*) / a.buyers / (b.buyers / a.n) AS lift
FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
GROUP BY 1, 2, 3, 4, a.n
