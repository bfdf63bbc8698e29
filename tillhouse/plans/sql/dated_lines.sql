-- The raw sale lines whose date key is in the calendar, with their date.
SELECT line.*, d_date AS ss_d_date
FROM raw_store_sales line JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
