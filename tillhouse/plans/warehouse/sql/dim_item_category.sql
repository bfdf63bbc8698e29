-- The categories of sold items, with their keys.
SELECT DISTINCT i_category AS ic_category, i_category_sk AS ic_category_sk FROM (${dim_item})
