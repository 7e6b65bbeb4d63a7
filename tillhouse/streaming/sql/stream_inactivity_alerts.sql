-- uses: purchase_gaps
SELECT customer_id, day AS last_purchase_day, day + 91 AS overdue_day, next_day AS returned_day
FROM purchase_gaps
WHERE coalesce(next_day, latest_day) - day > 90
