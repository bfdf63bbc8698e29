-- One version per product and start date from the extract and all deliveries, each closed by the next.
WITH winners AS (
    SELECT * FROM (SELECT *, 0 AS delivery_no FROM raw_item UNION ALL SELECT * FROM raw_item_delta)
    WHERE i_item_sk IS NOT NULL AND i_rec_start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY i_item_id, i_rec_start_date
        ORDER BY delivery_no DESC, i_item_sk DESC, i_current_price DESC NULLS LAST
    ) = 1
)
SELECT i_item_id, i_rec_start_date, lead(i_rec_start_date) OVER history - 1 AS i_rec_end_date,
    i_item_sk, i_current_price, delivery_no, lead(i_rec_start_date) OVER history IS NULL AS is_current
FROM winners
WINDOW history AS (PARTITION BY i_item_id ORDER BY i_rec_start_date)
