-- Clean sale lines, once per combination of their item and store rows, with those rows' texts.
SELECT line.*, coalesce(i_category, 'UNKNOWN') AS category, coalesce(s_city, 'UNKNOWN') AS city,
    coalesce(s_country, 'UNKNOWN') AS country
FROM (${clean_lines}) line
LEFT JOIN raw_item ON ss_item_sk = i_item_sk
LEFT JOIN raw_store ON ss_store_sk = s_store_sk
