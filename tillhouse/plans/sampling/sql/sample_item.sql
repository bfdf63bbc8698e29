-- All products but about one in eight.
SELECT * FROM raw_item WHERE ('0x' || left(md5(i_item_id), 8))::BIGINT % 8 > 0
