-- The ten best-selling named products of each month.
SELECT sale_month, row_number() OVER (PARTITION BY sale_month ORDER BY sum_sold DESC, ss_item_sk)::INT AS place,
    ss_item_sk, i_product_name, sum_sold
FROM (
    SELECT date_trunc('month', ss_d_date)::DATE AS sale_month, ss_item_sk, i_product_name,
        sum(coalesce(ss_quantity, 0))::BIGINT AS sum_sold
    FROM (${dated_lines}) JOIN (${product_names}) USING (ss_item_sk)
    GROUP BY ALL
)
QUALIFY place <= 10
