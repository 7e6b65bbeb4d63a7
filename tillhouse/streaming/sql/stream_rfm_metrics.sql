SELECT customer_id, max(transaction_date) AS last_purchase,
    (date_sub('day', max(transaction_date), max(max(transaction_date)) OVER ()) + 1)::INT
        AS recency,
    count(*) AS frequency, sum(quantity::DECIMAL(20, 2) * price) AS monetary
FROM fact_transactions JOIN dim_customer USING (customer_sk)
GROUP BY customer_id
