-- uses: clean_transactions
SELECT country, city, lat, lon, coalesce(sum(total_amount), 0) AS revenue, count(*) AS transactions
FROM clean_transactions
JOIN product_branches USING (product_name)
JOIN branch_directory USING (branch)
GROUP BY ALL
