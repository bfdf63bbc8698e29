-- The days that sales refer to, with placeholders and without nulls.
SELECT
    d_date_sk,
    coalesce(d_date_id, 'UNKNOWN') AS d_date_id,
    coalesce(d_date, DATE '1990-01-01') AS d_date,
    coalesce(d_month_seq, 0) AS d_month_seq,
    coalesce(d_week_seq, 0) AS d_week_seq,
    coalesce(d_quarter_seq, 0) AS d_quarter_seq,
    coalesce(d_year, 0) AS d_year,
    coalesce(d_dow, 0) AS d_dow,
    coalesce(d_moy, 0) AS d_moy,
    coalesce(d_dom, 0) AS d_dom,
    coalesce(d_qoy, 0) AS d_qoy,
    coalesce(d_fy_year, 0) AS d_fy_year,
    coalesce(d_fy_quarter_seq, 0) AS d_fy_quarter_seq,
    coalesce(d_fy_week_seq, 0) AS d_fy_week_seq,
    coalesce(d_day_name, 'UNKNOWN') AS d_day_name,
    coalesce(d_quarter_name, 'UNKNOWN') AS d_quarter_name,
    coalesce(d_holiday, 'UNKNOWN') AS d_holiday,
    coalesce(d_weekend, 'UNKNOWN') AS d_weekend,
    coalesce(d_following_holiday, 'UNKNOWN') AS d_following_holiday,
    coalesce(d_first_dom, 0) AS d_first_dom,
    coalesce(d_last_dom, 0) AS d_last_dom,
    coalesce(d_same_day_ly, 0) AS d_same_day_ly,
    coalesce(d_same_day_lq, 0) AS d_same_day_lq,
    coalesce(d_current_day, 'UNKNOWN') AS d_current_day,
    coalesce(d_current_week, 'UNKNOWN') AS d_current_week,
    coalesce(d_current_month, 'UNKNOWN') AS d_current_month,
    coalesce(d_current_quarter, 'UNKNOWN') AS d_current_quarter,
    coalesce(d_current_year, 'UNKNOWN') AS d_current_year
FROM (SELECT DISTINCT coalesce(ss_sold_date_sk, -1) AS d_date_sk FROM raw_store_sales)
LEFT JOIN raw_date_dim USING (d_date_sk)
