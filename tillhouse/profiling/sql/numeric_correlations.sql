-- uses: number_cells
WITH pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM number_cells a JOIN number_cells b
        ON a.src_seq = b.src_seq AND a.column_name < b.column_name
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY column_a, column_b, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY y NULLS LAST)
            + (count(*) OVER (PARTITION BY column_a, column_b, y) - 1) / 2 AS rank_y
    FROM pairs
)
SELECT column_a, column_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y) FILTER (x IS NOT NULL), NULL)
        AS spearman
FROM ranked
GROUP BY column_a, column_b
