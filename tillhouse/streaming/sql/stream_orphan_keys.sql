-- The customer, item and store keys on sale lines that their dimension lacks.
SELECT key_column, key_value, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
    min(d_date) AS first_date, max(d_date) AS last_date
FROM (${line_keys}) ANTI JOIN (${member_keys}) USING (key_column, key_value)
WHERE key_column <> 'ss_sold_date_sk' AND key_value IS NOT NULL
GROUP BY ALL
