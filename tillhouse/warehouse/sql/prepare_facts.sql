-- uses: warehouse_rules
SELECT * EXCLUDE (source, has_quantity, has_price) FROM warehouse_rules WHERE source = 'stage'
