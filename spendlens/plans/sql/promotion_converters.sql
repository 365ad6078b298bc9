-- Distinct converters per tenant, day, customer and lower-cased promotion in June 2024 (DuckDB dialect).
WITH facts AS (
    SELECT f.*, s.merchant_user_id
    FROM card_txns f
    JOIN merchant_stores s ON f.merchant_id = s.merchantid AND s.is_merchant_user AND s.country = 'GRC'
    WHERE f.par_dt BETWEEN 20240601 AND 20240630 AND f.country = 'GRC'
)
SELECT DISTINCT 'insights' AS tbl, f.merchant_user_id, f.par_dt, f.customer_id, lower(p.promotion_id) AS promotion_id
FROM facts f
JOIN promotions p ON p.merchant_id = f.merchant_user_id
JOIN promotion_customers c ON c.promotion_id = p.promotion_id AND c.customercode = f.customer_id
WHERE f.par_dt BETWEEN CAST(replace(p.startdate, '-', '') AS INTEGER) AND CAST(replace(p.enddate, '-', '') AS INTEGER)
