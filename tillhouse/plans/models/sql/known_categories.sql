-- Each product's smallest cleaned category, if it has one.
SELECT i_item_id, min(cleaned) FILTER (cleaned NOT IN ('', 'unknown')) AS known_category
FROM (
    SELECT i_item_id,
        translate(trim(i_category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cleaned
    FROM raw_item
)
GROUP BY ALL
