-- All customers but about one in eight.
SELECT * FROM raw_customer WHERE ('0x' || left(md5(c_customer_id), 8))::BIGINT % 8 > 0
