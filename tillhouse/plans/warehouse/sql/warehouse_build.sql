-- The size of each of the sixteen warehouse tables, and its units where it holds units.
SELECT 'f_store_sales' AS table_name, count(*) AS row_count, 22 AS column_count,
    coalesce(sum(ss_quantity), 0)::BIGINT AS quantity_total
FROM (${fact_store_sales})
UNION ALL SELECT 'a_store_sales_store_lvl', count(*), 30, coalesce(sum(sum_ss_quantity), 0)::BIGINT
    FROM (${rollup_store_daily})
UNION ALL SELECT 'a_store_sales_customer_lvl', count(*), 30, coalesce(sum(sum_ss_quantity), 0)::BIGINT
    FROM (${rollup_customer_daily})
UNION ALL SELECT 'a_store_sales_item_lvl', count(*), 30, coalesce(sum(sum_ss_quantity), 0)::BIGINT
    FROM (${rollup_item_daily})
UNION ALL SELECT 'a_store_sales_store_quantity_ma', count(*), 6, NULL FROM (${store_quantity_ma})
UNION ALL SELECT 'd_customer', count(*), 15, NULL FROM (${dim_customer})
UNION ALL SELECT 'd_date_dim', count(*), 28, NULL FROM (${dim_date})
UNION ALL SELECT 'd_item', count(*), 23, NULL FROM (${dim_item})
UNION ALL SELECT 'd_store', count(*), 31, NULL FROM (${dim_store})
UNION ALL SELECT 'd_item_category', count(*), 2, NULL FROM (${dim_item_category})
UNION ALL SELECT 'd_store_city', count(*), 2, NULL FROM (${dim_store_city})
UNION ALL SELECT 'd_store_country', count(*), 2, NULL FROM (${dim_store_country})
UNION ALL SELECT 'd_customer_invalid', count(*), 18, NULL FROM (${audit_customer})
UNION ALL SELECT 'd_date_dim_invalid', count(*), 28, NULL FROM (${audit_date})
UNION ALL SELECT 'd_item_invalid', count(*), 22, NULL FROM (${audit_item})
UNION ALL SELECT 'd_store_invalid', count(*), 29, NULL FROM (${audit_store})
