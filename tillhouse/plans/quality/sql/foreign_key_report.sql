-- Null, matched and orphan lines, and unreferenced members, for each dimension.
WITH members AS (${member_keys}), lines AS (${line_keys}),
    matched AS (SELECT * FROM lines SEMI JOIN members USING (key_column, key_value)),
    unmatched AS (SELECT * FROM lines ANTI JOIN members USING (key_column, key_value)),
    unreferenced AS (SELECT * FROM members ANTI JOIN lines USING (key_column, key_value))
SELECT checked AS key_column,
    (SELECT count(*) FROM lines WHERE key_column = checked AND key_value IS NULL) AS null_lines,
    (SELECT count(*) FROM matched WHERE key_column = checked) AS matched_lines,
    (SELECT count(key_value) FROM unmatched WHERE key_column = checked) AS orphan_lines,
    (SELECT count(DISTINCT key_value) FROM unmatched WHERE key_column = checked) AS orphan_keys,
    (SELECT count(*) FROM unreferenced WHERE key_column = checked) AS unreferenced_rows
FROM unnest(['ss_customer_sk', 'ss_item_sk', 'ss_store_sk', 'ss_sold_date_sk']) AS key_columns (checked)
