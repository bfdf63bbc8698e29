-- The customers that sales refer to, with placeholders and without nulls.
SELECT
    c_customer_sk,
    coalesce(c_customer_id, 'UNKNOWN') AS c_customer_id,
    coalesce(c_first_shipto_date_sk, 0) AS c_first_shipto_date_sk,
    coalesce(c_first_sales_date_sk, 0) AS c_first_sales_date_sk,
    coalesce(c_salutation, 'UNKNOWN') AS c_salutation,
    coalesce(c_first_name, 'UNKNOWN') AS c_first_name,
    coalesce(c_last_name, 'UNKNOWN') AS c_last_name,
    coalesce(c_preferred_cust_flag, 'UNKNOWN') AS c_preferred_cust_flag,
    coalesce(c_birth_day, 0) AS c_birth_day,
    coalesce(c_birth_month, 0) AS c_birth_month,
    coalesce(c_birth_year, 0) AS c_birth_year,
    coalesce(c_birth_country, 'UNKNOWN') AS c_birth_country,
    coalesce(c_login, 'UNKNOWN') AS c_login,
    coalesce(c_email_address, 'UNKNOWN') AS c_email_address,
    coalesce(c_last_review_date, 0) AS c_last_review_date
FROM (SELECT DISTINCT coalesce(ss_customer_sk, -1) AS c_customer_sk FROM raw_store_sales)
LEFT JOIN raw_customer USING (c_customer_sk)
