-- Every promotion target row with its tenant (DuckDB dialect).
SELECT p.merchant_id AS merchant_user_id, c.customercode AS customer_id, p.promotion_id
FROM promotion_customers c JOIN promotions p ON c.promotion_id = p.promotion_id
