-- uses: sales
SELECT country, city, lat, lon, product_name, sum(amount) AS revenue, count(*) AS orders,
    revenue::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY country, city, lat, lon), 0)
        AS share_of_location
FROM sales
GROUP BY country, city, lat, lon, product_name
