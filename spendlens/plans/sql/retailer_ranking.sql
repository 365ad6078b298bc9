-- Yearly 2023 domestic turnover per MCC and retailer, ranked with gaps (DuckDB dialect).
WITH stores AS (
    SELECT DISTINCT s.merchantid, r.retailer, s.mcc, c.category, c.hyper_category
    FROM merchant_stores s
    LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid
    LEFT JOIN mcc_categories c ON s.mcc = c.mcc
    WHERE s.country = 'GRC'
),
totals AS (
    SELECT st.mcc, st.retailer AS brand, st.category AS sector, st.hyper_category,
           CAST(sum(f.amount) AS DECIMAL(38,2)) AS yearly_amount
    FROM card_txns f JOIN stores st ON f.merchant_id = st.merchantid
    WHERE f.par_dt BETWEEN 20230101 AND 20231231
    GROUP BY 1, 2, 3, 4
)
SELECT 2023 AS year, mcc, sector, hyper_category, brand, yearly_amount,
       CAST(rank() OVER (PARTITION BY mcc ORDER BY yearly_amount DESC NULLS LAST) AS INTEGER) AS top_rank
FROM totals
