-- The distinct items of each ticket.
SELECT DISTINCT ss_ticket_number AS basket, ss_item_sk AS item FROM raw_store_sales WHERE ss_item_sk IS NOT NULL
