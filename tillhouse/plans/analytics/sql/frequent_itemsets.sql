-- The sets of up to four items in at least five baskets and one of a thousand, grown item by item.
WITH RECURSIVE members AS (
    SELECT *, count(DISTINCT basket) OVER () AS baskets FROM (${basket_members})
), holders AS (
    SELECT DISTINCT basket, baskets, []::BIGINT[] AS items FROM members
    UNION ALL (
        SELECT basket, holders.baskets, list_append(items, item)
        FROM holders JOIN members USING (basket)
        WHERE len(items) = 0 OR (len(items) < 4 AND item > items[-1])
        QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(5, holders.baskets / 1000)
    )
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS item_count, count(*) AS basket_count,
    count(*) / baskets AS support
FROM holders
WHERE len(items) > 0
GROUP BY items, baskets
