-- Days with returns, found by following what each customer holds of a product. Undated purchases come first.
WITH RECURSIVE daily AS (
    SELECT ss_customer_sk, product_sk, i_item_id, ss_d_date, sum(ss_quantity)::BIGINT AS change,
        max(ss_quantity) > 0 AS bought, -sum(least(ss_quantity, 0))::BIGINT AS returned_quantity,
        coalesce(-sum(ss_net_paid) FILTER (ss_quantity < 0), 0)::DECIMAL(17, 2) AS refund,
        row_number() OVER (PARTITION BY ss_customer_sk, product_sk ORDER BY ss_d_date NULLS FIRST) AS step
    FROM (${product_lines})
    WHERE ss_customer_sk IS NOT NULL AND product_sk IS NOT NULL
        AND (ss_quantity > 0 OR ss_quantity < 0 AND ss_d_date IS NOT NULL)
    GROUP BY 1, 2, 3, 4
), holdings AS (
    SELECT DISTINCT ss_customer_sk, product_sk, 0::BIGINT AS step, 0::BIGINT AS held, 0::BIGINT AS unbacked_quantity,
        NULL::DATE AS purchase_date
    FROM daily
    UNION ALL
    SELECT ss_customer_sk, product_sk, daily.step, greatest(held + change, 0), greatest(-held - change, 0),
        CASE WHEN bought THEN ss_d_date ELSE purchase_date END
    FROM holdings JOIN daily USING (ss_customer_sk, product_sk)
    WHERE daily.step = holdings.step + 1
)
SELECT ss_customer_sk, product_sk, i_item_id, ss_d_date, returned_quantity, refund, purchase_date,
    (ss_d_date - purchase_date)::INT AS days_held, unbacked_quantity
FROM daily JOIN holdings USING (ss_customer_sk, product_sk, step)
WHERE returned_quantity > 0
