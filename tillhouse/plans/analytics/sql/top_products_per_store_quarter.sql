-- The ten best-selling named products of each store and quarter.
SELECT ss_store_sk, sale_quarter,
    row_number() OVER (PARTITION BY ss_store_sk, sale_quarter ORDER BY sum_sold DESC, ss_item_sk)::INT AS place,
    ss_item_sk, i_product_name, sum_sold
FROM (
    SELECT coalesce(ss_store_sk, -1) AS ss_store_sk, date_trunc('quarter', ss_d_date)::DATE AS sale_quarter,
        ss_item_sk, i_product_name, sum(coalesce(ss_quantity, 0))::BIGINT AS sum_sold
    FROM (${dated_lines}) JOIN (${product_names}) USING (ss_item_sk)
    GROUP BY ALL
)
QUALIFY place <= 10
