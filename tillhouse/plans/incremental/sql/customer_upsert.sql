-- The customers, with each delivered key's latest row in place of its extracted ones.
SELECT *, 0 AS delivery_no, 'kept' AS change_type
FROM raw_customer ANTI JOIN raw_customer_delta USING (c_customer_sk)
UNION ALL (
    SELECT *, CASE WHEN c_customer_sk IN (SELECT c_customer_sk FROM raw_customer) THEN 'updated' ELSE 'inserted' END
    FROM raw_customer_delta
    QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY delivery_no DESC) = 1
)
