-- The sale lines that break a rule, with the names of the rules.
SELECT *, concat_ws(
    ',',
    CASE WHEN list_count([ss_sold_date_sk, ss_item_sk, ss_store_sk]) < 3 THEN 'missing_key' END,
    CASE WHEN ss_quantity + ss_wholesale_cost + ss_list_price + ss_sales_price + ss_ext_discount_amt
        + ss_ext_sales_price + ss_ext_wholesale_cost + ss_ext_list_price + ss_ext_tax + ss_coupon_amt
        + ss_net_paid + ss_net_paid_inc_tax + ss_net_profit IS NULL THEN 'missing_amount' END,
    CASE WHEN ss_ext_sales_price <> ss_quantity * ss_sales_price THEN 'bad_extension' END,
    CASE WHEN ss_net_paid + ss_coupon_amt <> ss_ext_sales_price THEN 'bad_net_paid' END,
    CASE WHEN ss_net_paid_inc_tax - ss_ext_tax <> ss_net_paid THEN 'bad_tax' END,
    CASE WHEN ss_net_profit + ss_ext_wholesale_cost <> ss_net_paid THEN 'bad_profit' END
) AS reasons
FROM raw_store_sales
WHERE reasons <> ''
