-- High-spender and dominant-channel labels of 2024-06 (DuckDB dialect).
WITH store_pairs AS (
    SELECT DISTINCT s.merchantid, c.category, c.hyper_category
    FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc
),
volumes AS (
    SELECT f.customer_id, CAST(f.par_dt // 100 AS INTEGER) AS par_ym, p.hyper_category, f.ecommerce_ind,
           CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount,
           CAST(sum(f.number_of_transactions) AS INTEGER) AS frequency
    FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
    WHERE f.par_dt BETWEEN 20230601 AND 20240630
    GROUP BY f.customer_id, f.par_dt // 100, p.category, p.hyper_category, coalesce(f.country = 'GRC', false),
             f.ecommerce_ind
),
spend AS (
    SELECT customer_id, hyper_category, sum(monthly_amount) AS spend
    FROM volumes WHERE hyper_category IS NOT NULL GROUP BY ALL
),
spenders AS (
    SELECT customer_id, hyper_category,
           CASE WHEN percent_rank() OVER (PARTITION BY hyper_category ORDER BY spend ASC NULLS FIRST) >= 0.8
                THEN 'high_spenders' END AS spending_profile
    FROM spend
),
channel AS (
    SELECT customer_id, hyper_category, ecommerce_ind, CAST(sum(frequency) AS HUGEINT) AS t
    FROM volumes WHERE hyper_category IS NOT NULL AND par_ym BETWEEN 202312 AND 202406 GROUP BY ALL
),
channel_share AS (
    SELECT *, sum(t) OVER (PARTITION BY customer_id) AS total FROM channel
),
channels AS (
    SELECT customer_id, hyper_category,
           CASE WHEN total = 0 OR total IS NULL OR t IS NULL THEN NULL
                WHEN ecommerce_ind AND sign(t) * sign(total) * ((2 * abs(t) * 10000 + abs(total)) // (2 * abs(total))) > 6666
                THEN 'digital_consumers'
                WHEN NOT ecommerce_ind AND sign(t) * sign(total) * ((2 * abs(t) * 10000 + abs(total)) // (2 * abs(total))) > 6666
                THEN 'in_store_consumers' END AS channel_preference
    FROM channel_share
),
labels AS (
    SELECT customer_id, hyper_category, spending_profile, NULL AS channel_preference
    FROM spenders WHERE spending_profile IS NOT NULL
    UNION ALL
    SELECT customer_id, hyper_category, NULL, channel_preference FROM channels WHERE channel_preference IS NOT NULL
)
SELECT 202406 AS par_ym, customer_id, hyper_category, max(spending_profile) AS spending_profile,
       max(channel_preference) AS channel_preference
FROM labels GROUP BY customer_id, hyper_category
