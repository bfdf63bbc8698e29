-- The days on which a store's units are over three standard deviations from its previous 90 days.
WITH daily AS (
    SELECT ss_store_sk, ss_d_date, sum(ss_quantity) AS units
    FROM (${dated_lines})
    WHERE ss_store_sk IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT span.ss_store_sk, d_date AS ss_d_date, coalesce(units, 0)::BIGINT AS quantity
    FROM (SELECT ss_store_sk, min(ss_d_date) AS first_day, max(ss_d_date) AS last_day FROM daily GROUP BY ALL) span
    JOIN raw_date_dim ON d_date BETWEEN first_day AND last_day
    LEFT JOIN daily ON daily.ss_store_sk = span.ss_store_sk AND daily.ss_d_date = d_date
)
SELECT *, avg(quantity) OVER baseline AS baseline_mean, stddev_samp(quantity) OVER baseline AS baseline_stddev,
    (quantity - baseline_mean) / baseline_stddev AS z_score
FROM series
WINDOW baseline AS (PARTITION BY ss_store_sk ORDER BY ss_d_date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 90 AND min(quantity) OVER baseline < max(quantity) OVER baseline
    AND abs(z_score) > 3
