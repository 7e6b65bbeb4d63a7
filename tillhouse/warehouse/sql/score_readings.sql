-- Each number field of each staged score row, as text and as it is read.
SELECT src_seq, column_name, nullif(trim(cell, ' '), '') AS t,
    CASE WHEN column_name = 'monetary'
        THEN try_cast(regexp_replace(t, '[^0-9.-]', '', 'g') AS DECIMAL(15, 4))
        WHEN regexp_full_match(t, '[+-]?[0-9]+(\.0+)?') THEN try_cast(split_part(t, '.', 1) AS INT)
    END AS number
FROM stage_rfm UNPIVOT INCLUDE NULLS
    (cell FOR column_name IN (recency, frequency, monetary, r_score, f_score, m_score, rfm_score))
