-- Competitor retailers per tenant with the list size, 2023 ranking (DuckDB dialect).
WITH stores AS (
    SELECT DISTINCT s.merchantid, r.retailer, s.mcc, c.category, c.hyper_category
    FROM merchant_stores s
    LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid
    LEFT JOIN mcc_categories c ON s.mcc = c.mcc
    WHERE s.country = 'GRC'
),
totals AS (
    SELECT st.mcc, st.retailer AS brand, st.category AS sector, st.hyper_category, sum(f.amount) AS yearly_amount
    FROM card_txns f JOIN stores st ON f.merchant_id = st.merchantid
    WHERE f.par_dt BETWEEN 20230101 AND 20231231
    GROUP BY 1, 2, 3, 4
),
ranking AS (
    SELECT mcc, brand, rank() OVER (PARTITION BY mcc ORDER BY yearly_amount DESC NULLS LAST) AS top_rank FROM totals
),
sizes AS (SELECT mcc, count(*) AS n FROM ranking GROUP BY 1),
tenants AS (
    SELECT DISTINCT s.merchant_user_id, r.retailer, s.merchant_mcc AS mcc,
           CASE WHEN starts_with(s.merchant_name, 'DEMO-') THEN substr(s.merchant_name, 6) ELSE s.merchant_name END
               AS resolved
    FROM merchant_stores s LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid
    WHERE s.is_merchant_user
),
positions AS (
    SELECT t.merchant_user_id, t.mcc, t.retailer, k.brand,
           CASE WHEN k.top_rank IS NULL THEN NULL WHEN k.top_rank <= 10 THEN 'top_10'
                WHEN k.top_rank >= k.n - 10 THEN 'last' ELSE 'other' END AS place,
           CAST(k.top_rank AS INTEGER) AS position_rank
    FROM tenants t
    LEFT JOIN (SELECT ranking.*, sizes.n FROM ranking JOIN sizes USING (mcc)) k
      ON t.mcc = k.mcc AND t.resolved = k.brand
),
auto AS (
    SELECT DISTINCT merchant_user_id, mcc, retailer, place, position_rank FROM positions
    WHERE place IS NOT NULL AND retailer = brand
),
cand AS (
    SELECT a.*, k.brand AS comp, k.top_rank AS r
    FROM auto a JOIN ranking k ON a.mcc = k.mcc WHERE k.brand IS NOT NULL AND k.brand <> a.retailer
),
picked AS (
    SELECT merchant_user_id, comp FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_user_id, mcc, retailer, place, position_rank
                                     ORDER BY r, comp) AS rn FROM cand WHERE place = 'top_10') WHERE rn <= 10
    UNION ALL
    SELECT merchant_user_id, comp FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_user_id, mcc, retailer, place, position_rank
                                     ORDER BY r DESC, comp) AS rn FROM cand WHERE place = 'last') WHERE rn <= 10
    UNION ALL
    SELECT merchant_user_id, comp FROM cand WHERE place = 'other' AND abs(r - position_rank) <= 5
),
explicit AS (SELECT merchant_user_id, trim(brand) AS comp FROM merchant_competitors WHERE merchant_user_id IS NOT NULL),
chosen AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM picked WHERE merchant_user_id NOT IN (SELECT merchant_user_id FROM explicit)
        UNION ALL SELECT * FROM explicit)
),
selection AS (
    SELECT merchant_user_id, comp AS comp_retailer, count(*) OVER (PARTITION BY merchant_user_id) AS total FROM chosen
)
SELECT merchant_user_id, comp_retailer, total FROM selection
