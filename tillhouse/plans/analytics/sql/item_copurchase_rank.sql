-- Weighted PageRank after twenty iterations, over the pairs of items that share three baskets.
WITH RECURSIVE links AS (
    SELECT unnest([item_a, item_b]) AS node, unnest([item_b, item_a]) AS neighbour, pair_baskets AS weight
    FROM (${item_pair_affinity})
), nodes AS (
    SELECT node, count(*) AS link_count, sum(weight)::BIGINT AS link_weight, count(*) OVER () AS node_count
    FROM links
    GROUP BY node
), scores AS (
    SELECT 0 AS iteration, node, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / node_count + 0.85 * sum(score * weight / link_weight)
    FROM scores JOIN links USING (node) JOIN nodes USING (node)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, node_count
)
SELECT node AS ss_item_sk, link_count, link_weight, score FROM nodes JOIN scores USING (node) WHERE iteration = 20
