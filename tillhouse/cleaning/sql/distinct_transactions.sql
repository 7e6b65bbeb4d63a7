-- uses: type_transactions
SELECT min(src_seq) AS src_seq, * EXCLUDE src_seq FROM type_transactions GROUP BY ALL
