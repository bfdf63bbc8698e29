-- The gaps between a product's sale days that its share of sale days makes very unlikely.
WITH daily AS (
    SELECT product_sk, i_item_id, ss_d_date, sum(ss_quantity) AS units,
        (lead(ss_d_date) OVER (PARTITION BY product_sk ORDER BY ss_d_date) - ss_d_date - 1)::INT AS gap_days
    FROM (${product_lines})
    WHERE product_sk IS NOT NULL AND ss_d_date IS NOT NULL AND ss_quantity > 0
    GROUP BY 1, 2, 3
), lives AS (
    SELECT product_sk, count(*) AS sale_days, max(ss_d_date) - min(ss_d_date) + 1 AS life_days, sum(units) AS life_units
    FROM daily
    GROUP BY ALL
)
SELECT product_sk, i_item_id, ss_d_date + 1 AS first_gap_date, ss_d_date + gap_days AS last_gap_date, gap_days,
    sale_days * pow(1 - sale_days / life_days, gap_days) AS chance,
    life_units * gap_days / (life_days - gap_days) AS lost_quantity
FROM daily JOIN lives USING (product_sk)
WHERE chance < 0.001
