SELECT transaction_id, transaction_date, customer_id, customer_sk, product_id, branch_id, quantity,
    price, try_cast(round(quantity::DECIMAL(20, 2) * price, 2) AS DECIMAL(14, 2)) AS total_amount,
    payment_method, transaction_status,
    place.region, place.branch, place.department, place.city, place.country, place.manager,
    place.lat, place.lon
FROM (FROM fact_transactions WHERE transaction_status = 'Completed')
SEMI JOIN dim_product USING (product_id)
JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_branch place USING (branch_id)
