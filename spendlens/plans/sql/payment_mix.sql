-- Per tenant and month: transactions, spend and buyers by payment type and channel (DuckDB dialect).
WITH stores AS (SELECT DISTINCT merchantid, merchant_user_id FROM merchant_stores WHERE merchant_user_id IS NOT NULL)
SELECT s.merchant_user_id, CAST(f.par_dt // 100 AS INTEGER) AS par_ym, f.payment_type, f.ecommerce_ind,
       CAST(sum(f.number_of_transactions) AS BIGINT) AS transactions, CAST(sum(f.amount) AS DECIMAL(25,2)) AS amount,
       count(DISTINCT f.customer_id) AS customers
FROM card_txns f JOIN stores s ON f.merchant_id = s.merchantid
WHERE f.par_dt BETWEEN 20240101 AND 20240630 GROUP BY 1, 2, 3, 4
