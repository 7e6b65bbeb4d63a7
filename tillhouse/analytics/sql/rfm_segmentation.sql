-- uses: rfm_snapshots
SELECT * EXCLUDE snapshot_year FROM rfm_snapshots
QUALIFY snapshot_year = max(snapshot_year) OVER ()
