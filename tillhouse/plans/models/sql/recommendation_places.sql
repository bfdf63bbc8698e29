-- The places that each customer's recommendations fill: ten, or as many as there are items they lack.
WITH history AS (FROM (${item_purchases}) WHERE in_history)
SELECT ss_customer_sk, unnest(generate_series(1, least(10, lacking)))::INT AS place
FROM (
    SELECT ss_customer_sk, (SELECT count(DISTINCT ss_item_sk) FROM history) - count(*) AS lacking
    FROM history
    GROUP BY 1
)
