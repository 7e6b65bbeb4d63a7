SELECT 'stage_transactions' AS source_table, * FROM stage_transactions
UNION ALL BY NAME
SELECT 'raw_transactions' AS source_table, * FROM raw_transactions
