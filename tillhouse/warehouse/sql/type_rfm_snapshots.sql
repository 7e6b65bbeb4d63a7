-- uses: score_readings
WITH numbers AS (
    SELECT src_seq, map_from_entries(list((column_name, number))) AS n,
        (count(t) - count(number))::INT AS bad_fields
    FROM score_readings GROUP BY src_seq
)
SELECT loaded_at, trim(s.customer_id, ' ') AS customer_id, src_seq,
    n['recency']::INT AS recency, n['frequency']::INT AS frequency, n['monetary'] AS monetary,
    n['r_score']::INT AS r_score, n['f_score']::INT AS f_score, n['m_score']::INT AS m_score,
    n['rfm_score']::INT AS rfm_score, nullif(trim(segment, ' '), '') AS segment,
    nullif(trim(value_tier, ' '), '') AS value_tier, bad_fields
FROM stage_rfm s JOIN numbers USING (src_seq)
WHERE trim(s.customer_id, ' ') <> ''
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY loaded_at, trim(s.customer_id, ' '))
