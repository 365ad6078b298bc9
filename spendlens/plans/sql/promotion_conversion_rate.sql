-- Targeted and converted customers per tenant and promotion, June 2024 purchases (DuckDB dialect).
WITH audience AS (
    SELECT p.merchant_id AS merchant_user_id, lower(p.promotion_id) AS promotion_id,
           count(DISTINCT c.customercode) AS audience
    FROM promotion_customers c JOIN promotions p ON c.promotion_id = p.promotion_id GROUP BY 1, 2
),
facts AS (
    SELECT f.*, s.merchant_user_id
    FROM card_txns f JOIN merchant_stores s ON f.merchant_id = s.merchantid AND s.is_merchant_user AND s.country = 'GRC'
    WHERE f.par_dt BETWEEN 20240601 AND 20240630 AND f.country = 'GRC'
),
conv AS (
    SELECT f.merchant_user_id, lower(p.promotion_id) AS promotion_id, count(DISTINCT f.customer_id) AS converters
    FROM facts f
    JOIN promotions p ON p.merchant_id = f.merchant_user_id
    JOIN promotion_customers c ON c.promotion_id = p.promotion_id AND c.customercode = f.customer_id
    WHERE f.par_dt BETWEEN CAST(replace(p.startdate, '-', '') AS INTEGER) AND CAST(replace(p.enddate, '-', '') AS INTEGER)
    GROUP BY 1, 2
)
SELECT a.merchant_user_id, a.promotion_id, a.audience, CAST(coalesce(c.converters, 0) AS BIGINT) AS converters,
       coalesce(c.converters, 0) / a.audience AS rate
FROM audience a LEFT JOIN conv c USING (merchant_user_id, promotion_id)
