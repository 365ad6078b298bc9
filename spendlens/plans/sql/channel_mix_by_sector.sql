-- Online versus in-store transactions and spend per month and hyper-category, all months (DuckDB dialect).
WITH store_pairs AS (
    SELECT DISTINCT s.merchantid, c.category, c.hyper_category
    FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc
),
v AS (
    SELECT CAST(f.par_dt // 100 AS INTEGER) AS par_ym, p.hyper_category, f.ecommerce_ind,
           CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount, CAST(sum(f.number_of_transactions) AS INTEGER) AS frequency
    FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
    GROUP BY f.customer_id, f.par_dt // 100, p.category, p.hyper_category, coalesce(f.country = 'GRC', false), f.ecommerce_ind
),
s AS (
    SELECT par_ym, hyper_category,
           CAST(coalesce(sum(frequency) FILTER (WHERE ecommerce_ind), 0) AS BIGINT) AS online_transactions,
           CAST(coalesce(sum(frequency) FILTER (WHERE NOT ecommerce_ind), 0) AS BIGINT) AS instore_transactions,
           CAST(coalesce(sum(monthly_amount) FILTER (WHERE ecommerce_ind), 0) AS DECIMAL(25,2)) AS online_amount,
           CAST(coalesce(sum(monthly_amount) FILTER (WHERE NOT ecommerce_ind), 0) AS DECIMAL(25,2)) AS instore_amount
    FROM v WHERE ecommerce_ind IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN online_transactions + instore_transactions = 0 THEN NULL
               ELSE online_transactions / (online_transactions + instore_transactions) END AS online_share
FROM s
