-- Customers and spend by month of first purchase and months since then.
WITH lines AS (
    SELECT *, date_trunc('month', min(ss_d_date) OVER (PARTITION BY ss_customer_sk))::DATE AS cohort_month
    FROM (${dated_lines})
    WHERE ss_customer_sk IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT ss_customer_sk) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, ss_d_date)::INT AS months_since,
    count(DISTINCT ss_customer_sk) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    sum(coalesce(ss_net_paid, 0))::DECIMAL(17, 2) AS net_paid
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
