-- Tenant share of each customer's June 2024 card spend, half-up to 2 places (DuckDB dialect).
WITH f AS (SELECT * FROM card_txns WHERE par_dt BETWEEN 20240601 AND 20240630 AND customer_id IS NOT NULL),
stores AS (SELECT DISTINCT merchantid, merchant_user_id FROM merchant_stores WHERE merchant_user_id IS NOT NULL),
wallet AS (SELECT customer_id, sum(amount) AS wallet FROM f GROUP BY 1),
tenant AS (
    SELECT s.merchant_user_id, f.customer_id, sum(f.amount) AS tenant_amount
    FROM f JOIN stores s ON f.merchant_id = s.merchantid GROUP BY 1, 2
),
cents AS (
    SELECT t.*, w.wallet, CAST(t.tenant_amount * 100 AS HUGEINT) AS a, CAST(w.wallet * 100 AS HUGEINT) AS b
    FROM tenant t JOIN wallet w USING (customer_id)
)
SELECT merchant_user_id, customer_id, CAST(tenant_amount AS DECIMAL(25,2)) AS tenant_amount,
       CAST(wallet AS DECIMAL(25,2)) AS wallet,
       CASE WHEN b = 0 OR b IS NULL OR a IS NULL THEN NULL
            ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) / 100
       END::DECIMAL(10,2) AS share
FROM cents
