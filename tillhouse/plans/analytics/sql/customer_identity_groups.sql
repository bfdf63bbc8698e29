-- Accounts grouped through chains of shared addresses or logins, ignoring placeholders.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT c_customer_sk, identifier,
        translate(trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT c_customer_sk, unnest(['address', 'login']) AS identifier, unnest([c_email_address, c_login]) AS given
        FROM raw_customer
    )
    WHERE c_customer_sk IS NOT NULL
), personal AS (
    SELECT * FROM holdings WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY identifier, folded) <= 20
), links AS (
    SELECT a.c_customer_sk AS account, b.c_customer_sk AS linked
    FROM personal a JOIN personal b USING (identifier, folded)
), reachable AS (
    SELECT c_customer_sk, c_customer_sk AS account FROM holdings
    UNION SELECT c_customer_sk, linked FROM reachable JOIN links USING (account)
), bought AS (
    SELECT ss_customer_sk AS account, sum(ss_quantity) AS units FROM raw_store_sales GROUP BY ALL
)
SELECT c_customer_sk, min(account) AS group_key, count(*) AS group_size,
    coalesce(sum(units), 0)::BIGINT AS group_quantity
FROM reachable LEFT JOIN bought USING (account)
GROUP BY ALL
