-- Exponentially weighted averages of each store's daily units, folded over its whole history.
WITH daily AS (
    SELECT coalesce(ss_store_sk, -1) AS ss_store_sk, ss_d_date, sum(ss_quantity) AS units
    FROM (${dated_lines})
    GROUP BY ALL
), series AS (
    SELECT span.ss_store_sk, d_date AS ss_d_date, coalesce(units, 0)::BIGINT AS quantity
    FROM (SELECT ss_store_sk, min(ss_d_date) AS first_day, max(ss_d_date) AS last_day FROM daily GROUP BY ALL) span
    JOIN raw_date_dim ON d_date BETWEEN first_day AND last_day
    LEFT JOIN daily ON daily.ss_store_sk = span.ss_store_sk AND daily.ss_d_date = d_date
)
SELECT ss_store_sk, ss_d_date, quantity,
    list_reduce(history, lambda smooth, units: 2 / 8 * units + (1 - 2 / 8) * smooth) AS smooth_7,
    list_reduce(history, lambda smooth, units: 2 / 31 * units + (1 - 2 / 31) * smooth) AS smooth_30,
    list_reduce(history, lambda smooth, units: 2 / 91 * units + (1 - 2 / 91) * smooth) AS smooth_90
FROM (SELECT *, list(quantity::DOUBLE) OVER (PARTITION BY ss_store_sk ORDER BY ss_d_date) AS history FROM series)
