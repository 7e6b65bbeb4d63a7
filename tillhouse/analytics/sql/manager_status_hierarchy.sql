-- uses: clean_transactions, product_owners
WITH prefixes AS (
    SELECT total_amount, unnest(
        [[manager, branch, product_name, transaction_status][1:n] FOR n IN range(5)]) AS path
    FROM clean_transactions JOIN product_owners USING (product_name)
), nodes AS (
    SELECT path, coalesce(sum(total_amount), 0) AS revenue FROM prefixes GROUP BY path
)
SELECT len(n.path)::INT AS depth, n.path[1] AS manager, n.path[2] AS branch,
    n.path[3] AS product_name, n.path[4] AS transaction_status, n.revenue,
    n.revenue::DOUBLE / nullif(parent.revenue, 0) AS share_of_parent
FROM nodes n LEFT JOIN nodes parent ON len(n.path) > 0 AND parent.path = n.path[1:len(n.path) - 1]
