-- uses: type_rfm_snapshots
WITH RECURSIVE segments AS (
    SELECT unnest(['Champions', 'At Risk', 'Newbies', 'Sleeping']) AS segment
), scorings AS (
    SELECT segment, src_seq,
        lead(segment) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS next_segment
    FROM type_rfm_snapshots JOIN segments USING (segment)
), chances AS (
    SELECT segment, coalesce(next_segment, segment) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY segment) AS chance
    FROM segments LEFT JOIN (FROM scorings WHERE next_segment IS NOT NULL) USING (segment)
    GROUP BY segment, next_segment
    UNION ALL
    SELECT segment, segment, 0 FROM segments
), steps AS (
    SELECT 0 AS step, segment,
        (count(src_seq) FILTER (next_segment IS NULL))::DOUBLE AS expected_customers
    FROM segments LEFT JOIN scorings USING (segment) GROUP BY segment
    UNION ALL
    SELECT step + 1, target, sum(expected_customers * chance)
    FROM steps JOIN chances USING (segment) WHERE step < 12 GROUP BY step, target
)
FROM steps
