-- The spend that customers shifted from each old store to each new one, over 91 days around its opening.
WITH lines AS (
    SELECT ss_customer_sk, ss_d_date, ss_net_paid, store
    FROM (${dated_lines})
    JOIN (SELECT s_store_sk, min(s_store_id) AS store FROM raw_store GROUP BY 1) ON ss_store_sk = s_store_sk
), openings AS (
    SELECT s_store_id AS new_store_id,
        least(min(s_rec_start_date), (SELECT min(ss_d_date) FROM lines WHERE store = s_store_id)) AS opening_date
    FROM raw_store
    GROUP BY s_store_id
), spends AS (
    SELECT new_store_id, opening_date, ss_customer_sk, store,
        greatest(sum(ss_net_paid) FILTER (ss_d_date < opening_date), 0) AS earlier,
        greatest(sum(ss_net_paid) FILTER (ss_d_date >= opening_date), 0) AS later
    FROM lines JOIN openings ON ss_d_date BETWEEN opening_date - 91 AND opening_date + 90
    WHERE opening_date BETWEEN (SELECT min(ss_d_date) + 91 FROM lines) AND (SELECT max(ss_d_date) - 90 FROM lines)
    GROUP BY ALL
), shoppers AS (
    SELECT new_store_id, ss_customer_sk, max(later) FILTER (store = new_store_id) AS at_new,
        greatest(sum(greatest(later - earlier, 0)), sum(greatest(earlier - later, 0))) AS shifted
    FROM spends
    GROUP BY ALL
)
SELECT new_store_id, store AS old_store_id, opening_date, count(*) AS customer_count,
    sum(earlier)::DECIMAL(17, 2) AS paid_before, sum(later)::DECIMAL(17, 2) AS paid_after,
    sum(greatest(earlier - later, 0)::DOUBLE * at_new / shifted) AS taken_net_paid
FROM spends JOIN shoppers USING (new_store_id, ss_customer_sk)
WHERE earlier > 0 AND at_new > 0
GROUP BY ALL
