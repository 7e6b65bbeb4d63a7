SELECT src_seq, trim(s.branch, ' ') AS branch, d.* EXCLUDE branch, d.branch IS NOT NULL AS listed,
    (s.city, s.country, s.region, s.department, s.manager, s.lat, s.lon) IS DISTINCT FROM
        (d.city, d.country, d.region, d.department, d.manager, d.lat, d.lon) AS changed
FROM stage_transactions s LEFT JOIN branch_directory d ON d.branch = trim(s.branch, ' ')
