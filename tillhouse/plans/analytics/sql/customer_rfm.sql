-- Each customer's recency, tickets and spend, scored by the fifths of customers who do worse.
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY ticket_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net_paid) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT ss_customer_sk, (max(max(ss_d_date)) OVER () - max(ss_d_date))::INT AS recency_days,
        count(DISTINCT ss_ticket_number) AS ticket_count, sum(coalesce(ss_net_paid, 0))::DECIMAL(17, 2) AS net_paid
    FROM (${dated_lines})
    WHERE ss_customer_sk IS NOT NULL
    GROUP BY ss_customer_sk
)
