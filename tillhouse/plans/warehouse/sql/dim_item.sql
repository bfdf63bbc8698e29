-- The item versions that sales refer to, with placeholders and without nulls.
WITH generated AS (${generated_keys})
SELECT
    coalesce(i_category, 'UNKNOWN') AS i_category,
    i_item_sk,
    coalesce(i_item_id, 'UNKNOWN') AS i_item_id,
    coalesce(i_rec_start_date, DATE '1990-01-01') AS i_rec_start_date,
    coalesce(i_rec_end_date, DATE '1990-01-01') AS i_rec_end_date,
    coalesce(i_item_desc, 'UNKNOWN') AS i_item_desc,
    coalesce(i_current_price, 0.00) AS i_current_price,
    coalesce(i_wholesale_cost, 0.00) AS i_wholesale_cost,
    coalesce(i_brand_id, 0) AS i_brand_id,
    coalesce(i_brand, 'UNKNOWN') AS i_brand,
    coalesce(i_class_id, 0) AS i_class_id,
    coalesce(i_class, 'UNKNOWN') AS i_class,
    coalesce(i_category_id, 0) AS i_category_id,
    coalesce(i_manufact_id, 0) AS i_manufact_id,
    coalesce(i_manufact, 'UNKNOWN') AS i_manufact,
    coalesce(i_size, 'UNKNOWN') AS i_size,
    coalesce(i_formulation, 'UNKNOWN') AS i_formulation,
    coalesce(i_color, 'UNKNOWN') AS i_color,
    coalesce(i_units, 'UNKNOWN') AS i_units,
    coalesce(i_container, 'UNKNOWN') AS i_container,
    coalesce(i_manager_id, 0) AS i_manager_id,
    coalesce(i_product_name, 'UNKNOWN') AS i_product_name,
    coalesce((SELECT sk FROM generated WHERE attribute = 'category' AND label = i_category), -1) AS i_category_sk
FROM (SELECT DISTINCT coalesce(ss_item_sk, -1) AS i_item_sk FROM raw_store_sales)
LEFT JOIN raw_item USING (i_item_sk)
