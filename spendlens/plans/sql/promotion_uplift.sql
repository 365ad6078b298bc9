-- Targeted customers' spend at the tenant during each promotion and as many days before it (DuckDB dialect).
WITH p AS (
    SELECT promotion_id, merchant_id AS merchant_user_id, CAST(startdate AS DATE) AS s, CAST(enddate AS DATE) AS e
    FROM promotions WHERE startdate IS NOT NULL AND enddate IS NOT NULL AND CAST(startdate AS DATE) <= CAST(enddate AS DATE)
),
t AS (SELECT DISTINCT promotion_id, customercode FROM promotion_customers),
facts AS (
    SELECT f.customer_id, f.amount, CAST(strptime(CAST(f.par_dt AS VARCHAR), '%Y%m%d') AS DATE) AS d, s.merchant_user_id
    FROM card_txns f JOIN merchant_stores s ON f.merchant_id = s.merchantid AND s.is_merchant_user AND s.country = 'GRC'
    WHERE f.country = 'GRC'
),
hits AS (
    SELECT p.promotion_id, f.customer_id, f.amount, f.d >= p.s AS during
    FROM p JOIN t ON t.promotion_id = p.promotion_id
    JOIN facts f ON f.merchant_user_id = p.merchant_user_id AND f.customer_id = t.customercode
    WHERE f.d BETWEEN p.s - CAST(datediff('day', p.s, p.e) + 1 AS INTEGER) AND p.e
),
spend AS (
    SELECT promotion_id, count(DISTINCT customer_id) FILTER (WHERE NOT during) AS buyers_before,
           count(DISTINCT customer_id) FILTER (WHERE during) AS buyers_during,
           sum(amount) FILTER (WHERE NOT during) AS before_amount, sum(amount) FILTER (WHERE during) AS during_amount
    FROM hits GROUP BY 1
)
SELECT p.promotion_id, p.merchant_user_id,
       (SELECT count(*) FROM t WHERE t.promotion_id = p.promotion_id) AS targeted,
       CAST(coalesce(sp.buyers_before, 0) AS BIGINT) AS buyers_before,
       CAST(coalesce(sp.buyers_during, 0) AS BIGINT) AS buyers_during,
       CAST(coalesce(sp.before_amount, 0) AS DECIMAL(25,2)) AS before_amount,
       CAST(coalesce(sp.during_amount, 0) AS DECIMAL(25,2)) AS during_amount,
       CAST(coalesce(sp.during_amount, 0) - coalesce(sp.before_amount, 0) AS DECIMAL(26,2)) AS uplift
FROM p LEFT JOIN spend sp USING (promotion_id)
