-- uses: current_customers
SELECT segment,
    CASE WHEN recency <= 30 THEN '0-30' WHEN recency <= 60 THEN '31-60'
        WHEN recency <= 90 THEN '61-90' WHEN recency > 90 THEN '90+' ELSE 'unknown' END
        AS activity_group,
    count(*) AS customers, coalesce(sum(monetary), 0) AS monetary,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_of_segment
FROM current_customers
GROUP BY 1, 2
