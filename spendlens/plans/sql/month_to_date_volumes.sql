-- Customer volumes of 2024-06-01..2024-06-15 only (DuckDB dialect).
WITH store_pairs AS (
    SELECT DISTINCT s.merchantid, c.category, c.hyper_category
    FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc
),
grouped AS (
    SELECT f.customer_id, CAST(f.par_dt // 100 AS INTEGER) AS par_ym, p.category AS sector, p.hyper_category,
           coalesce(f.country = 'GRC', false) AS gr_ind, f.ecommerce_ind,
           CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount,
           CAST(sum(f.number_of_transactions) AS INTEGER) AS frequency
    FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
    WHERE f.par_dt BETWEEN 20240601 AND 20240615
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT customer_id, sector, hyper_category, monthly_amount, frequency, gr_ind,
       CAST(sum(monthly_amount) OVER (PARTITION BY par_ym, customer_id) AS DECIMAL(15,2)) AS total_wallet,
       ecommerce_ind, par_ym
FROM grouped
