-- Each customer's current version.
SELECT * FROM dim_customer WHERE is_current
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
