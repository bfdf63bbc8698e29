-- All sale lines with nulls filled, and with their date or 1990-01-01.
SELECT line.*, coalesce(d_date, DATE '1990-01-01') AS ss_d_date
FROM (${fill_na_fact}) line LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
