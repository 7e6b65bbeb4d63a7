-- The feed with placeholders turned into null.
SELECT src_seq,
    if(COLUMNS(* EXCLUDE src_seq) IN ('', 'nan', 'NaN', 'NAN', 'None', '<NA>'),
       NULL, COLUMNS(* EXCLUDE src_seq))
FROM raw_transactions
