-- The sales fact.
WITH generated AS (${generated_keys})
SELECT ss_store_sk, ss_item_sk, ss_sold_date_sk, ss_customer_sk, ss_ticket_number, ss_quantity,
    ss_wholesale_cost, ss_list_price, ss_sales_price, ss_ext_discount_amt, ss_ext_sales_price,
    ss_ext_wholesale_cost, ss_ext_list_price, ss_ext_tax, ss_coupon_amt, ss_net_paid,
    ss_net_paid_inc_tax, ss_net_profit, ss_d_date,
    coalesce((SELECT sk FROM generated WHERE attribute = 'category' AND label = category), -1) AS ss_item_category_sk,
    coalesce((SELECT sk FROM generated WHERE attribute = 'city' AND label = city), -1) AS ss_store_city_sk,
    coalesce((SELECT sk FROM generated WHERE attribute = 'country' AND label = country), -1) AS ss_store_country_sk
FROM (${fact_lines})
