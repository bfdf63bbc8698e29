-- The cities of stores with sales, with their keys.
SELECT DISTINCT s_city AS sc_city, s_city_sk AS sc_city_sk FROM (${dim_store})
