-- Distinct June 2024 store visits with interests and segment labels in the store's hyper-category (DuckDB dialect).
WITH store_pairs AS (
    SELECT DISTINCT s.merchantid, c.category, c.hyper_category
    FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc
),
volumes AS (
    SELECT f.customer_id, p.hyper_category, CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount
    FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
    WHERE f.par_dt BETWEEN 20230601 AND 20240630
    GROUP BY f.customer_id, f.par_dt // 100, p.category, p.hyper_category, coalesce(f.country = 'GRC', false),
             f.ecommerce_ind
),
amounts AS (
    SELECT customer_id, hyper_category, CAST(sum(monthly_amount) * 100 AS HUGEINT) AS a
    FROM volumes GROUP BY ALL
),
totals AS (
    SELECT *, sum(a) OVER (PARTITION BY customer_id) AS t FROM amounts
),
shares AS (
    SELECT customer_id, hyper_category,
           CASE WHEN t = 0 OR t IS NULL OR a IS NULL THEN NULL
                ELSE sign(a) * sign(t) * ((2 * abs(a) * 10000 + abs(t)) // (2 * abs(t))) END AS share
    FROM totals
),
peers AS (
    SELECT hyper_category, sum(share) AS s, count(share) AS n FROM shares GROUP BY ALL
),
interests AS (
    SELECT DISTINCT sh.customer_id, c.sector AS shopping_interests
    FROM shares sh
    JOIN peers p ON sh.hyper_category = p.hyper_category
    JOIN (SELECT DISTINCT hyper_category, sector FROM mcc_categories WHERE sector IS NOT NULL) c
      ON c.hyper_category = sh.hyper_category
    WHERE p.n > 0 AND sh.share > sign(p.s) * ((2 * abs(p.s) + p.n) // (2 * p.n))
),
seg_volumes AS (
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
    FROM seg_volumes WHERE hyper_category IS NOT NULL GROUP BY ALL
),
spenders AS (
    SELECT customer_id, hyper_category,
           CASE WHEN percent_rank() OVER (PARTITION BY hyper_category ORDER BY spend ASC NULLS FIRST) >= 0.8
                THEN 'high_spenders' END AS spending_profile
    FROM spend
),
channel AS (
    SELECT customer_id, hyper_category, ecommerce_ind, CAST(sum(frequency) AS HUGEINT) AS t
    FROM seg_volumes WHERE hyper_category IS NOT NULL AND par_ym BETWEEN 202312 AND 202406 GROUP BY ALL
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
),
segments AS (
    SELECT customer_id, hyper_category, max(spending_profile) AS spending_profile,
           max(channel_preference) AS channel_preference
    FROM labels GROUP BY customer_id, hyper_category
),
holders AS (SELECT DISTINCT * FROM cardholders),
own_interests AS (SELECT * FROM interests WHERE customer_id IN (SELECT customer_id FROM holders)),
store_retailers AS (
    SELECT s.merchantid, r.retailer, r.brand
    FROM (SELECT DISTINCT merchantid, retailer_info_id FROM merchant_stores) s
    LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid
)
SELECT DISTINCT v.merchant_id, v.customer_id, v.mcc,
       CASE WHEN i.shopping_interests IS NULL OR i.shopping_interests = '' THEN 'other_category'
            ELSE i.shopping_interests END AS shopping_interests,
       g.hyper_category, g.spending_profile, g.channel_preference, sr.retailer, sr.brand, v.par_dt
FROM (SELECT DISTINCT merchant_id, customer_id, mcc, par_dt FROM card_txns WHERE par_dt BETWEEN 20240601 AND 20240630) v
LEFT JOIN own_interests i ON v.customer_id = i.customer_id
LEFT JOIN (SELECT DISTINCT s.merchantid, c.hyper_category AS store_hc
           FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc) h ON v.merchant_id = h.merchantid
LEFT JOIN segments g ON g.customer_id = v.customer_id AND g.hyper_category = h.store_hc
LEFT JOIN store_retailers sr ON v.merchant_id = sr.merchantid
