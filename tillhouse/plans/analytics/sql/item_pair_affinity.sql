-- The pairs of items that share at least three baskets, with confidence and lift.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM (${basket_members})
), pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_baskets, a.baskets AS a_baskets, b.baskets AS b_baskets
    FROM members a JOIN members b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL
)
SELECT *, pair_baskets / a_baskets AS confidence_ab, pair_baskets / b_baskets AS confidence_ba,
    (SELECT count(DISTINCT basket) FROM members) * pair_baskets / (a_baskets * b_baskets) AS lift
FROM pairs
WHERE pair_baskets >= 3
