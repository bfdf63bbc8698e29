-- Delivered lines by whether their day was still open: at most a week behind earlier deliveries.
WITH lines AS (
    SELECT * FROM raw_store_sales_delta LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
), bounded AS (
    SELECT *, (SELECT max(d_date) - 7 FROM lines earlier WHERE earlier.delivery_no < lines.delivery_no) AS open_from
    FROM lines
)
SELECT delivery_no, coalesce(ss_store_sk, -1) AS ss_store_sk,
    CASE WHEN d_date IS NULL THEN 'undated' WHEN d_date < open_from THEN 'late' ELSE 'on_time' END AS status,
    open_from, count(*) AS line_count, sum(coalesce(ss_quantity, 0))::BIGINT AS quantity
FROM bounded
GROUP BY ALL
