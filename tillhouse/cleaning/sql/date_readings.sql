-- How each distinct date text of the feed and the stage is read.
WITH texts AS (
    SELECT transaction_date AS date_text FROM raw_transactions
    UNION SELECT transaction_date FROM stage_transactions
), shaped AS (
    SELECT date_text, trim(date_text, ' ') AS t,
        CASE regexp_replace(t, '[0-9]', '9', 'g')
            WHEN '9999-99-99' THEN 'iso_date'
            WHEN '9999-99-99 99:99:99' THEN 'iso_datetime'
            WHEN '9999-99-99T99:99:99' THEN 'iso_datetime'
            WHEN '9999/99/99' THEN 'year_first'
            WHEN '99/99/9999' THEN 'month_first'
        END AS shape,
        try_strptime(t, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y',
                         '%Y/%m/%d']) AS moment
    FROM texts
)
SELECT date_text,
    CASE WHEN shape IS NOT NULL AND year(moment) >= 1 THEN moment END AS parsed_at,
    CASE WHEN coalesce(t, '') = '' THEN 'missing' WHEN parsed_at IS NULL THEN 'invalid'
        ELSE shape END AS layout
FROM shaped
