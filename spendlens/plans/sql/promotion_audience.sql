-- Distinct targeted customers per promotion, conversion-table shape (DuckDB dialect).
SELECT DISTINCT 'promotions' AS tbl, p.merchant_id AS merchant_user_id, -1 AS par_dt,
       c.customercode AS customer_id, lower(p.promotion_id) AS promotion_id
FROM promotion_customers c JOIN promotions p ON c.promotion_id = p.promotion_id
