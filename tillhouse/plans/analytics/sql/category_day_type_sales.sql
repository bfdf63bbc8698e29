-- Each category's units per day of each type, and their ratio to its weekdays.
WITH lines AS (
    SELECT * FROM (${fact_lines}) WHERE ss_d_date <> DATE '1990-01-01'
), typed_days AS (
    SELECT d_date, CASE WHEN d_holiday = 'Y' THEN 'holiday' WHEN d_following_holiday = 'Y' THEN 'after_holiday'
        WHEN d_weekend = 'Y' THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM raw_date_dim
    WHERE d_date BETWEEN (SELECT min(ss_d_date) FROM lines) AND (SELECT max(ss_d_date) FROM lines)
), totals AS (
    SELECT category, day_type, day_count, sum(ss_quantity)::BIGINT AS quantity,
        sum(ss_quantity) / day_count AS daily_quantity
    FROM lines
    JOIN typed_days ON ss_d_date = d_date
    JOIN (SELECT day_type, count(*) AS day_count FROM typed_days GROUP BY ALL) USING (day_type)
    GROUP BY category, day_type, day_count
)
SELECT totals.*, totals.daily_quantity / ordinary.daily_quantity AS uplift
FROM totals
LEFT JOIN totals ordinary
    ON ordinary.category = totals.category AND ordinary.day_type = 'weekday' AND ordinary.quantity > 0
