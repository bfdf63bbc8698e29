-- Per delivery and amount: nulls, and the largest gap between its distribution and the extract's.
WITH amounts AS (
    FROM (FROM raw_store_sales_delta UNION ALL BY NAME FROM raw_store_sales)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        ss_quantity, ss_wholesale_cost, ss_list_price, ss_sales_price, ss_ext_discount_amt, ss_ext_sales_price,
        ss_ext_wholesale_cost, ss_ext_list_price, ss_ext_tax, ss_coupon_amt, ss_net_paid, ss_net_paid_inc_tax,
        ss_net_profit))
), sides AS (
    SELECT compared.delivery_no, column_name, amount,
        count(amounts.delivery_no) AS delivered, count(*) - delivered AS extracted
    FROM (SELECT DISTINCT delivery_no FROM raw_store_sales_delta) compared
    JOIN amounts ON coalesce(amounts.delivery_no, compared.delivery_no) = compared.delivery_no
    GROUP BY 1, 2, 3
), gaps AS (
    SELECT *, abs(sum(delivered) OVER so_far / nullif(sum(delivered) OVER whole, 0)
        - sum(extracted) OVER so_far / nullif(sum(extracted) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY delivery_no, column_name, amount IS NULL),
        so_far AS (PARTITION BY delivery_no, column_name, amount IS NULL ORDER BY amount)
)
SELECT delivery_no, column_name,
    coalesce(sum(delivered) FILTER (amount IS NOT NULL), 0)::BIGINT AS value_count,
    coalesce(sum(extracted) FILTER (amount IS NOT NULL), 0)::BIGINT AS baseline_count,
    1 - value_count / sum(delivered) AS null_share,
    1 - baseline_count / nullif(sum(extracted), 0) AS baseline_null_share,
    max(gap) FILTER (amount IS NOT NULL) AS distance,
    distance > greatest(0.05, 1.95 * sqrt(1 / value_count + 1 / baseline_count)) AS is_drifted
FROM gaps
GROUP BY 1, 2
