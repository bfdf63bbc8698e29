-- Each ticket's lines in its latest delivery, or in the extract if no delivery holds it.
SELECT * FROM raw_store_sales ANTI JOIN raw_store_sales_delta USING (ss_ticket_number)
UNION ALL (
    SELECT * EXCLUDE (delivery_no) FROM raw_store_sales_delta
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY ss_ticket_number)
)
