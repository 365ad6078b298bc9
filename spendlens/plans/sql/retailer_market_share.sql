-- Monthly turnover share of each retailer within each MCC at domestic stores, 2024-01..06 (DuckDB dialect).
WITH stores AS (
    SELECT DISTINCT s.merchantid, s.mcc, r.retailer
    FROM merchant_stores s LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid WHERE s.country = 'GRC'
),
sums AS (
    SELECT CAST(f.par_dt // 100 AS INTEGER) AS par_ym, s.mcc, s.retailer, sum(f.amount) AS amount,
           CAST(sum(f.number_of_transactions) AS BIGINT) AS transactions
    FROM card_txns f JOIN stores s ON f.merchant_id = s.merchantid
    WHERE f.par_dt BETWEEN 20240101 AND 20240630 GROUP BY 1, 2, 3
)
SELECT par_ym, mcc, retailer, CAST(amount AS DECIMAL(25,2)) AS amount, transactions,
       CASE WHEN sum(amount) OVER w = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(sum(amount) OVER w AS DOUBLE) END AS share
FROM sums WINDOW w AS (PARTITION BY par_ym, mcc)
