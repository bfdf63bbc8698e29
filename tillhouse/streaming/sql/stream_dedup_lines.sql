-- The sale lines without copies.
SELECT DISTINCT * FROM raw_store_sales
