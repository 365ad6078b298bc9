-- Loyalty stores with an in-programme flag (DuckDB dialect).
SELECT CAST(merchantkey AS VARCHAR) AS mid, enddate IS NULL AS is_loyalty_store FROM loyalty_merchants
