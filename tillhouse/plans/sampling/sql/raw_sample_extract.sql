-- Each raw table's rows before and after sampling.
SELECT 'store_sales' AS table_name, (SELECT count(*) FROM raw_store_sales) AS rows_in, count(*) AS rows_out
FROM (${sample_sales_by_ticket})
UNION ALL SELECT 'customer', (SELECT count(*) FROM raw_customer), count(*) FROM (${sample_customer})
UNION ALL SELECT 'item', (SELECT count(*) FROM raw_item), count(*) FROM (${sample_item})
UNION ALL SELECT 'store', (SELECT count(*) FROM raw_store), count(*) FROM (${sample_store})
UNION ALL SELECT 'date_dim', count(*), count(*) FROM raw_date_dim
