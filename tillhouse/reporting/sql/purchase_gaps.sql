-- uses: sales
-- Each buyer's purchase days, each with the next one and with the day of the latest sale.
SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
    max(day) OVER () AS latest_day
FROM sales
GROUP BY customer_id, day
