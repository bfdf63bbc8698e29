-- Items ranked by revenue and classed by the share of revenue that better items hold.
WITH revenues AS (
    SELECT ss_item_sk, sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid
    FROM raw_store_sales
    WHERE ss_item_sk IS NOT NULL
    GROUP BY ALL
    HAVING net_paid > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(net_paid) OVER best_first AS cumulative,
        sum(net_paid) OVER () AS revenue
    FROM revenues
    WINDOW best_first AS (ORDER BY net_paid DESC, ss_item_sk)
)
SELECT ss_item_sk, net_paid, place, cumulative::DOUBLE / revenue AS cumulative_share,
    CASE WHEN cumulative - net_paid < 0.80 * revenue THEN 'A'
        WHEN cumulative - net_paid < 0.95 * revenue THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
