-- uses: rfm_segmentation
SELECT segment,
    (row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id))::INT
        AS spend_rank,
    customer_id, recency, frequency, monetary
FROM rfm_segmentation
QUALIFY spend_rank <= 5
