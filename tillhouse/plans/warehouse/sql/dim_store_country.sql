-- The countries of stores with sales, with their keys.
SELECT DISTINCT s_country AS sc_country, s_country_sk AS sc_country_sk FROM (${dim_store})
