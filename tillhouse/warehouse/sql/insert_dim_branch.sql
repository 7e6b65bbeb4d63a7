-- uses: prepare_facts
WITH firsts AS (
    SELECT *, [branch, city, country, region, department, manager] AS place
    FROM prepare_facts WHERE branch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY loaded_at, src_seq) = 1
)
SELECT *, NULL::TIMESTAMP AS inserted_at FROM dim_branch
UNION ALL
SELECT greatest((SELECT max(branch_id) FROM dim_branch), 0) + row_number() OVER (
        ORDER BY loaded_at, branch, city NULLS FIRST, country NULLS FIRST, region NULLS FIRST,
            department NULLS FIRST, manager NULLS FIRST),
    branch, city, country, region, department, manager, lat, lon, loaded_at
FROM firsts ANTI JOIN dim_branch d
    ON place IS NOT DISTINCT FROM [d.branch, d.city, d.country, d.region, d.department, d.manager]
