-- Per month of 2024-01..2024-06 and hyper-category: counts of segment labels (DuckDB dialect).
WITH store_pairs AS (
    SELECT DISTINCT s.merchantid, c.category, c.hyper_category
    FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc
),
volumes AS (
    SELECT f.customer_id, CAST(f.par_dt // 100 AS INTEGER) AS par_ym, p.hyper_category, f.ecommerce_ind,
           CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount,
           CAST(sum(f.number_of_transactions) AS INTEGER) AS frequency
    FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
    WHERE f.par_dt BETWEEN 20230101 AND 20240630
    GROUP BY f.customer_id, f.par_dt // 100, p.category, p.hyper_category, coalesce(f.country = 'GRC', false),
             f.ecommerce_ind
),
months AS (
    SELECT m, CAST(strftime(strptime(CAST(m AS VARCHAR) || '01', '%Y%m%d') - INTERVAL 12 MONTH, '%Y%m') AS INTEGER) AS m12,
           CAST(strftime(strptime(CAST(m AS VARCHAR) || '01', '%Y%m%d') - INTERVAL 6 MONTH, '%Y%m') AS INTEGER) AS m6
    FROM (VALUES (202401), (202402), (202403), (202404), (202405), (202406)) t(m)
),
spend AS (
    SELECT mo.m AS par_ym, v.customer_id, v.hyper_category, sum(v.monthly_amount) AS spend
    FROM months mo JOIN volumes v ON v.par_ym BETWEEN mo.m12 AND mo.m
    WHERE v.hyper_category IS NOT NULL GROUP BY ALL
),
spenders AS (
    SELECT par_ym, customer_id, hyper_category,
           CASE WHEN percent_rank() OVER (PARTITION BY par_ym, hyper_category ORDER BY spend ASC NULLS FIRST) >= 0.8
                THEN 'high_spenders' END AS spending_profile
    FROM spend
),
channel AS (
    SELECT mo.m AS par_ym, v.customer_id, v.hyper_category, v.ecommerce_ind, CAST(sum(v.frequency) AS HUGEINT) AS t
    FROM months mo JOIN volumes v ON v.par_ym BETWEEN mo.m6 AND mo.m
    WHERE v.hyper_category IS NOT NULL GROUP BY ALL
),
channel_share AS (SELECT *, sum(t) OVER (PARTITION BY par_ym, customer_id) AS total FROM channel),
channels AS (
    SELECT par_ym, customer_id, hyper_category,
           CASE WHEN total = 0 OR total IS NULL OR t IS NULL THEN NULL
                WHEN ecommerce_ind AND sign(t) * sign(total) * ((2 * abs(t) * 10000 + abs(total)) // (2 * abs(total))) > 6666
                THEN 'digital_consumers'
                WHEN NOT ecommerce_ind AND sign(t) * sign(total) * ((2 * abs(t) * 10000 + abs(total)) // (2 * abs(total))) > 6666
                THEN 'in_store_consumers' END AS channel_preference
    FROM channel_share
),
labels AS (
    SELECT par_ym, customer_id, hyper_category, spending_profile, NULL AS channel_preference
    FROM spenders WHERE spending_profile IS NOT NULL
    UNION ALL
    SELECT par_ym, customer_id, hyper_category, NULL, channel_preference FROM channels WHERE channel_preference IS NOT NULL
),
segments AS (
    SELECT par_ym, customer_id, hyper_category, max(spending_profile) AS spending_profile,
           max(channel_preference) AS channel_preference
    FROM labels GROUP BY par_ym, customer_id, hyper_category
)
SELECT par_ym, hyper_category, count(*) FILTER (WHERE spending_profile = 'high_spenders') AS high_spenders,
       count(*) FILTER (WHERE channel_preference = 'digital_consumers') AS digital,
       count(*) FILTER (WHERE channel_preference = 'in_store_consumers') AS in_store, count(*) AS labelled
FROM segments GROUP BY 1, 2
