-- uses: clean_transactions, type_transactions
WITH titled AS (
    SELECT t.product_name AS spelling, c.product_name AS label, c.total_amount,
        regexp_replace(spelling, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
        if(bare = '', '', array_to_string(list_transform(
            regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1:1]) || lower(run[2:])), '')) AS product_title
    FROM clean_transactions c JOIN type_transactions t USING (src_seq)
)
SELECT product_title, label, count(*) AS transactions, count(DISTINCT spelling) AS spellings,
    coalesce(sum(total_amount), 0) AS revenue,
    CASE WHEN by_title.branch IS NOT NULL THEN 'name' WHEN label <> 'Other' THEN 'prefix'
        ELSE 'fallback' END AS matched_by,
    coalesce(by_title.branch, by_label.branch) AS branch, d.branch IS NOT NULL AS on_map
FROM titled
LEFT JOIN product_branches by_title ON by_title.product_name = product_title
LEFT JOIN product_branches by_label ON by_label.product_name = label
LEFT JOIN branch_directory d ON d.branch = coalesce(by_title.branch, by_label.branch)
GROUP BY ALL
