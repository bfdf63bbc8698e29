-- Each customer's tickets and recency 90 days before the data ends, and whether they came back.
SELECT ss_customer_sk, count(DISTINCT ss_ticket_number) FILTER (age >= 0) AS ticket_count,
    (min(age) FILTER (age >= 0))::INT AS recency_days, min(age) < 0 AS came_back
FROM (SELECT *, max(ss_d_date) OVER () - 90 - ss_d_date AS age FROM (${dated_lines}) WHERE ss_customer_sk IS NOT NULL)
GROUP BY ALL
HAVING max(age) >= 0
