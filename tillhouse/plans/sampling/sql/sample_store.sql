-- All stores but about one in ten.
SELECT * FROM raw_store WHERE ('0x' || left(md5(s_store_id), 8))::BIGINT % 10 > 0
