-- uses: clean_transactions
-- Every customer's metrics, scores and segment at the end of each year.
WITH purchases AS (
    SELECT * FROM clean_transactions WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL
), metrics AS (
    SELECT snapshot_year, customer_id,
        (date_sub('day', max(transaction_date),
            max(max(transaction_date)) OVER (PARTITION BY snapshot_year)) + 1)::INT AS recency,
        count(*) AS frequency, sum(total_amount) AS monetary
    FROM purchases
    JOIN (SELECT DISTINCT year(transaction_date)::INT AS snapshot_year FROM purchases)
        ON year(transaction_date) <= snapshot_year
    GROUP BY snapshot_year, customer_id
), scored AS (
    SELECT *, greatest(count(*) OVER y - 1, 1) AS span,
        4 - greatest(1, ceil(3 * (rank() OVER (y ORDER BY recency, customer_id) - 1) / span))::INT
            AS r_score,
        greatest(1, ceil(3 * (rank() OVER (y ORDER BY frequency, customer_id) - 1) / span))::INT
            AS f_score,
        greatest(1, ceil(3 * (rank() OVER (y ORDER BY monetary, customer_id) - 1) / span))::INT
            AS m_score
    FROM metrics
    WINDOW y AS (PARTITION BY snapshot_year)
)
SELECT * EXCLUDE span, concat(r_score, f_score, m_score) AS rfm_score,
    CASE WHEN rfm_score SIMILAR TO '3[23][23]' THEN 'Champions'
        WHEN rfm_score SIMILAR TO '[12][23].' THEN 'At Risk'
        WHEN rfm_score SIMILAR TO '31.' THEN 'Newbies' ELSE 'Sleeping' END AS segment
FROM scored
