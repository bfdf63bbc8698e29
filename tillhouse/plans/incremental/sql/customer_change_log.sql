-- The values of a customer that differ from one state to the next.
WITH states AS (
    FROM (SELECT *, 0 AS delivery_no FROM raw_customer UNION ALL SELECT * FROM raw_customer_delta) state
    QUALIFY row_number() OVER (
        PARTITION BY c_customer_sk, delivery_no
        ORDER BY c_customer_id DESC, c_current_cdemo_sk DESC, c_current_hdemo_sk DESC, c_current_addr_sk DESC,
            c_first_shipto_date_sk DESC, c_first_sales_date_sk DESC, c_salutation DESC, c_first_name DESC,
            c_last_name DESC, c_preferred_cust_flag DESC, c_birth_day DESC, c_birth_month DESC, c_birth_year DESC,
            c_birth_country DESC, c_login DESC, c_email_address DESC, c_last_review_date DESC
    ) = 1
), texts AS (
    SELECT c_customer_sk, delivery_no, COLUMNS(* EXCLUDE (c_customer_sk, delivery_no))::VARCHAR FROM states
)
SELECT c_customer_sk, delivery_no, column_name, lag(new_value) OVER in_turn AS old_value, new_value
FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (c_customer_sk, delivery_no))))
WINDOW in_turn AS (PARTITION BY c_customer_sk, column_name ORDER BY delivery_no)
QUALIFY row_number() OVER in_turn > 1 AND old_value IS DISTINCT FROM new_value
