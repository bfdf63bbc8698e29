-- The sums and means in a rollup's select list. Money means are cut off at seven places and then
-- rounded, since dividing decimals would give a double.
sum(ss_item_sk)::BIGINT AS sum_ss_item_sk,
sum(ss_quantity)::BIGINT AS sum_ss_quantity,
sum(ss_wholesale_cost)::DECIMAL(17, 2) AS sum_ss_wholesale_cost,
sum(ss_list_price)::DECIMAL(17, 2) AS sum_ss_list_price,
sum(ss_sales_price)::DECIMAL(17, 2) AS sum_ss_sales_price,
sum(ss_ext_discount_amt)::DECIMAL(17, 2) AS sum_ss_ext_discount_amt,
sum(ss_ext_list_price)::DECIMAL(17, 2) AS sum_ss_ext_list_price,
sum(ss_ext_tax)::DECIMAL(17, 2) AS sum_ss_ext_tax,
sum(ss_coupon_amt)::DECIMAL(17, 2) AS sum_ss_coupon_amt,
sum(ss_net_paid)::DECIMAL(17, 2) AS sum_ss_net_paid,
sum(ss_net_paid_inc_tax)::DECIMAL(17, 2) AS sum_ss_net_paid_inc_tax,
sum(ss_net_profit)::DECIMAL(17, 2) AS sum_ss_net_profit,
avg(ss_item_sk) AS avg_ss_item_sk,
avg(ss_quantity) AS avg_ss_quantity,
(sum(COLUMNS('ss_(wholesale_cost|list_price|sales_price|ext_(discount_amt|list_price|tax)|coupon_amt|net_.*)') * 100)::HUGEINT
    * 100000 // count(*) * 0.0000001)::DECIMAL(11, 6) AS 'avg_\0'
