-- Each store's first and last sale date, its sale days and the calendar days between them.
SELECT *, (SELECT count(*) FROM raw_date_dim WHERE d_date BETWEEN min_d_date AND max_d_date) AS calendar_days
FROM (
    SELECT ss_store_sk, min(ss_d_date) AS min_d_date, max(ss_d_date) AS max_d_date,
        count(DISTINCT ss_d_date) AS sale_days
    FROM (${clean_lines})
    GROUP BY ALL
)
