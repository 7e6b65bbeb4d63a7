-- uses: cohort_rows
SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS customers,
    first(count(DISTINCT customer_id)) OVER (PARTITION BY cohort_month ORDER BY cohort_index)
        AS cohort_size,
    customers / cohort_size AS retention
FROM cohort_rows
GROUP BY cohort_month, cohort_index
