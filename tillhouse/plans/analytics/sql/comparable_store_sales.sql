-- Monthly takings against a year earlier, for all lines and for stores that traded throughout both months.
WITH days AS (
    SELECT (SELECT min(s_store_id) FROM raw_store WHERE s_store_sk = ss_store_sk) AS store, ss_d_date,
        coalesce(sum(ss_net_paid), 0) AS paid
    FROM (${dated_lines})
    GROUP BY 1, 2
), lives AS (
    SELECT store, min(ss_d_date) AS opened, count(*) AS sale_days, max(ss_d_date) - opened + 1 AS life_days
    FROM days
    GROUP BY store
), gaps AS (
    SELECT store, (SELECT date_trunc('month', min(ss_d_date))::DATE FROM days) AS first_day, opened - 1 AS final_day
    FROM lives
    UNION ALL
    SELECT store, ss_d_date + 1, coalesce(
        lead(ss_d_date) OVER (PARTITION BY store ORDER BY ss_d_date) - 1, (SELECT last_day(max(ss_d_date)) FROM days))
    FROM days
), months AS (
    SELECT store, date_trunc('month', ss_d_date)::DATE AS sale_month, sum(paid) AS paid FROM days GROUP BY ALL
), marked AS (
    SELECT *, NOT EXISTS (
        FROM gaps JOIN lives USING (store)
        WHERE store = months.store AND first_day <= last_day(sale_month) AND final_day >= sale_month
            AND sale_days * pow(1 - sale_days / life_days, final_day - first_day + 1) < 0.001) AS is_whole
    FROM months
), totals AS (
    SELECT sale_month,
        coalesce(sum(later.paid), 0)::DECIMAL(17, 2) AS net_paid,
        coalesce(sum(earlier.paid), 0)::DECIMAL(17, 2) AS prior_net_paid,
        count(*) FILTER (later.is_whole AND earlier.is_whole) AS comparable_stores,
        coalesce(sum(later.paid) FILTER (later.is_whole AND earlier.is_whole), 0)::DECIMAL(17, 2)
            AS comparable_net_paid,
        coalesce(sum(earlier.paid) FILTER (later.is_whole AND earlier.is_whole), 0)::DECIMAL(17, 2)
            AS comparable_prior_net_paid
    FROM marked later
    FULL JOIN (SELECT * REPLACE ((sale_month + INTERVAL 1 YEAR)::DATE AS sale_month) FROM marked) earlier
        USING (store, sale_month)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN prior_net_paid > 0 THEN net_paid / prior_net_paid - 1 END AS growth,
    CASE WHEN comparable_prior_net_paid > 0 THEN comparable_net_paid / comparable_prior_net_paid - 1 END
        AS comparable_growth
FROM totals
WHERE sale_month BETWEEN (SELECT min(sale_month) + INTERVAL 1 YEAR FROM months) AND (SELECT max(sale_month) FROM months)
