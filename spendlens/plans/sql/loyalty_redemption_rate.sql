-- Per tenant and month: loyalty points collected and redeemed at its stores (DuckDB dialect).
WITH stores AS (SELECT DISTINCT merchantid, merchant_user_id FROM merchant_stores WHERE merchant_user_id IS NOT NULL),
s AS (
    SELECT st.merchant_user_id, CAST(strftime(l.transactiondate, '%Y%m') AS INTEGER) AS par_ym,
           CAST(sum(l.actualcollectedpoints) AS BIGINT) AS collected, CAST(sum(l.redeempoints) AS BIGINT) AS redeemed,
           count(DISTINCT l.customerkey) AS members
    FROM loyalty_txns l JOIN stores st ON l.filler_2 = st.merchantid GROUP BY 1, 2
)
SELECT *, CASE WHEN collected = 0 THEN NULL ELSE redeemed / collected END AS ratio FROM s
