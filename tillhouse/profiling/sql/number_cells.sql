-- uses: feed_numbers
-- The feed's three numbers in long form.
FROM feed_numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (quantity, price, amount))
