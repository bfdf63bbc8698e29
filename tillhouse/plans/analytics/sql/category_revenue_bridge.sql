-- Each category's change in takings from year to year, split into four effects.
WITH years AS (
    SELECT product_sk, year(ss_d_date)::INT AS sale_year, coalesce(sum(ss_quantity), 0) AS units,
        coalesce(sum(ss_net_paid), 0) AS paid
    FROM (${product_lines})
    WHERE ss_d_date IS NOT NULL
    GROUP BY ALL
), categories AS (
    SELECT product_sk, min(i_category) AS known_category
    FROM raw_item JOIN (${item_products}) ON i_item_sk = ss_item_sk
    WHERE i_category <> 'UNKNOWN'
    GROUP BY ALL
), compared AS (
    SELECT *, units > 0 AND prior_units > 0 AS continues,
        coalesce(known_category, 'UNKNOWN') AS category
    FROM years
    FULL JOIN (SELECT product_sk, sale_year + 1 AS sale_year, units AS prior_units, paid AS prior_paid FROM years)
        USING (product_sk, sale_year)
    LEFT JOIN categories USING (product_sk)
    WHERE sale_year BETWEEN (SELECT min(sale_year) + 1 FROM years) AND (SELECT max(sale_year) FROM years)
), steps AS (
    SELECT category, sale_year,
        coalesce(sum(prior_paid), 0) AS prior_total,
        coalesce(sum(prior_paid) FILTER (continues), 0) AS continuing_before,
        coalesce((continuing_before * 100)::HUGEINT * sum(units) FILTER (continues)
            // sum(prior_units) FILTER (continues) * 0.01, 0) AS at_old_mean_price,
        coalesce(sum((prior_paid * 100)::HUGEINT * units // nullif(prior_units, 0) * 0.01) FILTER (continues), 0)
            AS at_old_prices,
        coalesce(sum(paid) FILTER (continues), 0) AS continuing_after,
        coalesce(sum(paid), 0) AS total
    FROM compared
    GROUP BY category, sale_year
)
SELECT category, sale_year, prior_total::DECIMAL(17, 2) AS prior_net_paid,
    (at_old_mean_price - continuing_before)::DECIMAL(17, 2) AS volume_effect,
    (at_old_prices - at_old_mean_price)::DECIMAL(17, 2) AS mix_effect,
    (continuing_after - at_old_prices)::DECIMAL(17, 2) AS price_effect,
    (total - continuing_after - prior_total + continuing_before)::DECIMAL(17, 2) AS range_effect,
    total::DECIMAL(17, 2) AS net_paid
FROM steps
