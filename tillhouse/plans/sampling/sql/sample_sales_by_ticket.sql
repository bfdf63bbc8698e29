-- The lines of about one ticket in fifty.
SELECT * FROM raw_store_sales WHERE ('0x' || left(md5(ss_ticket_number::VARCHAR), 8))::BIGINT % 50 = 0
