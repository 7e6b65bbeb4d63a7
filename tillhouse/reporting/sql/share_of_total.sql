-- uses: sales
WITH selection AS (
    SELECT product_name, sum(amount) AS revenue, count(*) AS orders FROM sales
    WHERE year = (SELECT max(year) FROM sales) AND segment IN ('Champions', 'At Risk')
    GROUP BY product_name
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share_of_selection,
    revenue::DOUBLE / (SELECT nullif(sum(amount), 0) FROM sales WHERE product_name = s.product_name)
        AS share_of_product,
    revenue::DOUBLE / (SELECT nullif(sum(amount), 0) FROM sales) AS share_of_all
FROM selection s
