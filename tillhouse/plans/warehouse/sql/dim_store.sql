-- The store versions that sales refer to, with placeholders and without nulls.
WITH generated AS (${generated_keys})
SELECT
    coalesce(s_country, 'UNKNOWN') AS s_country,
    coalesce(s_city, 'UNKNOWN') AS s_city,
    s_store_sk,
    coalesce(s_store_id, 'UNKNOWN') AS s_store_id,
    coalesce(s_rec_start_date, DATE '1990-01-01') AS s_rec_start_date,
    coalesce(s_rec_end_date, DATE '1990-01-01') AS s_rec_end_date,
    coalesce(s_closed_date_sk, 0) AS s_closed_date_sk,
    coalesce(s_store_name, 'UNKNOWN') AS s_store_name,
    coalesce(s_number_employees, 0) AS s_number_employees,
    coalesce(s_floor_space, 0) AS s_floor_space,
    coalesce(s_hours, 'UNKNOWN') AS s_hours,
    coalesce(s_manager, 'UNKNOWN') AS s_manager,
    coalesce(s_market_id, 0) AS s_market_id,
    coalesce(s_geography_class, 'UNKNOWN') AS s_geography_class,
    coalesce(s_market_desc, 'UNKNOWN') AS s_market_desc,
    coalesce(s_market_manager, 'UNKNOWN') AS s_market_manager,
    coalesce(s_division_id, 0) AS s_division_id,
    coalesce(s_division_name, 'UNKNOWN') AS s_division_name,
    coalesce(s_company_id, 0) AS s_company_id,
    coalesce(s_company_name, 'UNKNOWN') AS s_company_name,
    coalesce(s_street_number, 'UNKNOWN') AS s_street_number,
    coalesce(s_street_name, 'UNKNOWN') AS s_street_name,
    coalesce(s_street_type, 'UNKNOWN') AS s_street_type,
    coalesce(s_suite_number, 'UNKNOWN') AS s_suite_number,
    coalesce(s_county, 'UNKNOWN') AS s_county,
    coalesce(s_state, 'UNKNOWN') AS s_state,
    coalesce(s_zip, 'UNKNOWN') AS s_zip,
    coalesce(s_gmt_offset, 0.00) AS s_gmt_offset,
    coalesce(s_tax_percentage, 0.00) AS s_tax_percentage,
    coalesce((SELECT sk FROM generated WHERE attribute = 'city' AND label = s_city), -1) AS s_city_sk,
    coalesce((SELECT sk FROM generated WHERE attribute = 'country' AND label = s_country), -1) AS s_country_sk
FROM (SELECT DISTINCT coalesce(ss_store_sk, -1) AS s_store_sk FROM raw_store_sales)
LEFT JOIN raw_store USING (s_store_sk)
