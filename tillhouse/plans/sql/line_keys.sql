-- Each raw sale line once per dimension key, with its quantity and its date if it has one.
SELECT unnest(['ss_customer_sk', 'ss_item_sk', 'ss_store_sk', 'ss_sold_date_sk']) AS key_column,
    unnest([ss_customer_sk, ss_item_sk, ss_store_sk, ss_sold_date_sk]) AS key_value,
    coalesce(ss_quantity, 0) AS quantity, d_date
FROM raw_store_sales LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
