-- Dated lines by the item version that they name and the one in force on their day.
WITH lines AS (
    SELECT *, coalesce((
        SELECT i_item_sk FROM raw_item
        WHERE i_item_id = product AND i_item_sk IS NOT NULL AND i_rec_start_date <= ss_d_date
        ORDER BY i_rec_start_date DESC, i_item_sk DESC
        LIMIT 1
    ), -1) AS valid_item_sk
    FROM (${dated_lines})
    JOIN (SELECT i_item_sk AS ss_item_sk, min(i_item_id) AS product FROM raw_item GROUP BY ALL) USING (ss_item_sk)
)
SELECT ss_item_sk, valid_item_sk, count(*) AS line_count, sum(coalesce(ss_quantity, 0))::BIGINT AS quantity,
    min(ss_d_date) AS first_date, max(ss_d_date) AS last_date
FROM lines
GROUP BY ALL
