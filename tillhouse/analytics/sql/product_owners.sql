-- uses: clean_transactions
-- The branch and manager that answer for each cleaned product.
SELECT product_name,
    regexp_replace(coalesce(branch, 'Unknown'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS branch,
    city, country,
    regexp_replace(coalesce(manager, 'Unknown'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS manager,
    lat, lon
FROM (SELECT DISTINCT product_name FROM clean_transactions)
LEFT JOIN product_branches USING (product_name)
LEFT JOIN branch_directory USING (branch)
