-- uses: sales
-- Each buyer's revenue.
SELECT customer_id, sum(amount) AS revenue FROM sales GROUP BY customer_id
