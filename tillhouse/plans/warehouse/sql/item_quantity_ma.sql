-- Each item's mean line quantity on every day of its range, with moving averages.
WITH means AS (
    SELECT ss_d_date, coalesce(ss_item_sk, -1) AS ss_item_sk, avg(coalesce(ss_quantity, 0)) AS mean
    FROM (${dated_lines})
    GROUP BY ALL
), series AS (
    SELECT d_date AS ss_d_date, span.ss_item_sk, coalesce(mean, 0) AS avg_ss_quantity
    FROM (SELECT ss_item_sk, min(ss_d_date) AS first_day, max(ss_d_date) AS last_day FROM means GROUP BY ALL) span
    JOIN raw_date_dim ON d_date BETWEEN first_day AND last_day
    LEFT JOIN means ON means.ss_item_sk = span.ss_item_sk AND means.ss_d_date = d_date
)
SELECT *,
    avg(avg_ss_quantity) OVER (by_day ROWS 7 PRECEDING) AS "7d_ma_quantity",
    avg(avg_ss_quantity) OVER (by_day ROWS 30 PRECEDING) AS "1m_ma_quantity",
    avg(avg_ss_quantity) OVER (by_day ROWS 90 PRECEDING) AS "1q_ma_quantity"
FROM series
WINDOW by_day AS (PARTITION BY ss_item_sk ORDER BY ss_d_date)
