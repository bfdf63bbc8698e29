-- The item and store versions that don't end on the day before the next one starts.
WITH versions AS (
    SELECT 'raw_item' AS table_name, i_item_id AS business_id, i_item_sk AS version_key,
        i_rec_start_date AS start_date, i_rec_end_date AS end_date
    FROM raw_item
    UNION SELECT 'raw_store', s_store_id, s_store_sk, s_rec_start_date, s_rec_end_date FROM raw_store
), successive AS (
    SELECT *, lead(version_key) OVER history AS next_key, lead(start_date) OVER history AS next_start_date
    FROM versions
    WHERE version_key IS NOT NULL AND start_date IS NOT NULL
    WINDOW history AS (PARTITION BY table_name, business_id ORDER BY start_date, version_key, end_date NULLS LAST)
)
SELECT *, CASE WHEN end_date IS NULL OR end_date >= next_start_date THEN 'overlap' ELSE 'gap' END AS problem
FROM successive
WHERE next_key IS NOT NULL AND end_date IS DISTINCT FROM next_start_date - 1
