-- uses: number_cells
WITH ranges AS (
    SELECT column_name, min(v) AS lo, max(v) - min(v) AS span
    FROM number_cells WHERE v IS NOT NULL GROUP BY column_name
), binned AS (
    SELECT column_name, v, if(span = 0, 0,
        least(49, 50 * ((v - lo) * 10000)::HUGEINT // (span * 10000)::HUGEINT)) AS bin
    FROM number_cells JOIN ranges USING (column_name)
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin FROM ranges
)
SELECT column_name, bins.bin, (lo + span * bins.bin * 0.02)::DECIMAL(28, 6) AS lower_edge,
    (lo + span * (bins.bin + 1) * 0.02)::DECIMAL(28, 6) AS upper_edge, count(v) AS row_count
FROM bins LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
