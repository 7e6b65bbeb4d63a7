-- uses: number_cells
SELECT column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
    count(DISTINCT v) AS distinct_count, count(*) FILTER (v = 0) AS zero_count,
    count(*) FILTER (v < 0) AS negative_count, min(v) AS min_value, max(v) AS max_value,
    avg(v)::DOUBLE AS mean_value, stddev_samp(v) AS stddev_value,
    quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS median_value,
    quantile_cont(v::DOUBLE, 0.75) AS q3
FROM number_cells
GROUP BY column_name
