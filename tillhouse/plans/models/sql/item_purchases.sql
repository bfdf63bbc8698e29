-- Who bought which item, in the history or in the last 90 days.
SELECT DISTINCT ss_customer_sk, ss_item_sk, ss_d_date <= max(ss_d_date) OVER () - 90 AS in_history
FROM (${dated_lines})
WHERE ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL
