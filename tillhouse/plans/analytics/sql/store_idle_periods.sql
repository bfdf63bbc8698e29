-- Stretches of at least seven days between two sale days of a store.
SELECT ss_store_sk, lag(ss_d_date) OVER (PARTITION BY ss_store_sk ORDER BY ss_d_date) + 1 AS first_idle_date,
    ss_d_date - 1 AS last_idle_date, (ss_d_date - first_idle_date)::INT AS idle_days
FROM (SELECT DISTINCT ss_store_sk, ss_d_date FROM (${dated_lines}) WHERE ss_store_sk IS NOT NULL)
QUALIFY idle_days >= 7
