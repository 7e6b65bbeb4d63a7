-- uses: purchase_gaps
SELECT customer_id, count(*) AS purchase_days, min(day) AS first_day, max(day) AS last_day,
    median(next_day - day) AS median_gap, max(next_day - day)::INT AS longest_gap,
    count(*) FILTER (next_day - day > 90) AS comebacks,
    (max(latest_day) + 1 - max(day))::INT AS days_inactive
FROM purchase_gaps
GROUP BY customer_id
