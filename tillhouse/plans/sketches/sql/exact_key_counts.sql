-- The lines of every customer, date, item and store key.
SELECT key_column, coalesce(key_value, -1) AS key_value, count(*) AS line_count FROM (${line_keys}) GROUP BY 1, 2
