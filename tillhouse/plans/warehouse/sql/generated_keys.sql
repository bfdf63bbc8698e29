-- The key of every category, city and country: its hash, moved up past texts with the same hash.
WITH texts AS (
    SELECT 'category' AS attribute, i_category AS label FROM raw_item
    UNION SELECT 'city', s_city FROM raw_store
    UNION SELECT 'country', s_country FROM raw_store
), hashed AS (
    SELECT *, ('0x' || left(md5(label), 8))::BIGINT AS bucket FROM texts WHERE label <> 'UNKNOWN'
)
SELECT attribute, label,
    bucket + (row_number() OVER (PARTITION BY attribute, bucket ORDER BY label) - 1) * 4294967296 AS sk
FROM hashed
