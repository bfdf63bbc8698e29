-- The sold items that the extract lacked, with their delivered texts and their fact rows.
WITH generated AS (
    WITH raw_item AS (FROM raw_item UNION ALL BY NAME FROM raw_item_delta)
    SELECT * FROM (${generated_keys})
), placeholders AS (
    SELECT ss_item_sk, count(*) AS fact_rows, sum(ss_quantity)::BIGINT AS quantity
    FROM (${fact_lines}) ANTI JOIN raw_item ON ss_item_sk = i_item_sk
    GROUP BY ALL
)
SELECT ss_item_sk, i_item_sk IS NOT NULL AS is_repaired, coalesce(i_product_name, 'UNKNOWN') AS i_product_name,
    coalesce(i_category, 'UNKNOWN') AS i_category, coalesce(sk, -1) AS ss_item_category_sk, fact_rows, quantity
FROM placeholders
LEFT JOIN (SELECT DISTINCT i_item_sk, i_product_name, i_category FROM raw_item_delta) ON ss_item_sk = i_item_sk
LEFT JOIN generated ON attribute = 'category' AND label = i_category
