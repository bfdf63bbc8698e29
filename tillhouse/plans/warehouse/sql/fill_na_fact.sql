-- The raw sale lines with -1 for null dimension keys and 0 for all other nulls.
SELECT coalesce(COLUMNS(*), 0::TINYINT)
FROM (
    SELECT * REPLACE (
        coalesce(ss_sold_date_sk, -1) AS ss_sold_date_sk, coalesce(ss_item_sk, -1) AS ss_item_sk,
        coalesce(ss_customer_sk, -1) AS ss_customer_sk, coalesce(ss_store_sk, -1) AS ss_store_sk
    )
    FROM raw_store_sales
)
