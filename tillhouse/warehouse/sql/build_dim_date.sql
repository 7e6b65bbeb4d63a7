SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT DISTINCT transaction_date::DATE AS d FROM fact_transactions)
