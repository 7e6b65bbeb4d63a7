-- uses: date_readings
WITH tested AS (
    SELECT loaded_at, src_seq, trim(transaction_id, ' ') AS id,
        CASE WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'no_customer'
            WHEN parsed_at IS NULL THEN 'no_date' END AS defect
    FROM stage_transactions LEFT JOIN date_readings ON transaction_date = date_text
), judged AS (
    SELECT loaded_at, CASE WHEN defect IS NOT NULL THEN defect
        WHEN src_seq > min(src_seq) OVER (PARTITION BY defect, id, loaded_at) THEN 'repeat_in_load'
        WHEN id IN (SELECT transaction_id FROM fact_transactions) THEN 'already_stored'
        WHEN loaded_at > min(loaded_at) OVER (PARTITION BY defect, id) THEN 'replayed'
        ELSE 'inserted' END AS outcome
    FROM tested
)
SELECT loaded_at, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY loaded_at) AS share
FROM judged
GROUP BY loaded_at, outcome
