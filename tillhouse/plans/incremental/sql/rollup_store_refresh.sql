-- The daily store rollup over the current lines, marking the store-days that deliveries touched.
WITH touched AS (
    SELECT DISTINCT coalesce(d_date, DATE '1990-01-01') AS ss_d_date, coalesce(ss_store_sk, -1) AS ss_store_sk,
        true AS is_touched
    FROM (FROM raw_store_sales UNION ALL BY NAME FROM raw_store_sales_delta)
    LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
    WHERE ss_ticket_number IN (SELECT ss_ticket_number FROM raw_store_sales_delta)
), refreshed AS (
    WITH raw_store_sales AS (${current_lines})
    SELECT * FROM (${rollup_store_daily})
)
SELECT refreshed.*, is_touched IS NOT NULL AS is_restated
FROM refreshed LEFT JOIN touched USING (ss_d_date, ss_store_sk)
