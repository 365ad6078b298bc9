-- Domestic June 2024 purchases at tenants' domestic stores with demographics, activity, rewards and promotions (DuckDB dialect).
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
tenants AS (
    SELECT DISTINCT merchantid, merchant_user_id FROM merchant_stores WHERE merchant_user_id IS NOT NULL
),
days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS par_dt,
           CAST(strftime(d - INTERVAL 6 MONTH, '%Y%m%d') AS INTEGER) AS from_dt
    FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) r(d)
),
counts AS (
    SELECT d.par_dt, t.merchant_user_id, f.customer_id, sum(f.number_of_transactions) AS c
    FROM days d
    JOIN card_txns f ON f.par_dt BETWEEN d.from_dt AND d.par_dt
    JOIN tenants t ON f.merchant_id = t.merchantid
    GROUP BY 1, 2, 3
),
thresholds AS (
    SELECT par_dt, merchant_user_id, sum(c) AS total, count(DISTINCT customer_id) AS n
    FROM counts GROUP BY 1, 2
),
activity AS (
    SELECT c.merchant_user_id, c.customer_id, c.par_dt,
           CASE WHEN c.c > t.total / t.n THEN 'frequent' ELSE 'less_frequent' END AS activity
    FROM counts c JOIN thresholds t USING (par_dt, merchant_user_id)
    WHERE c.customer_id IS NOT NULL AND t.n > 0
),
holders AS (SELECT DISTINCT * FROM cardholders),
geo AS (SELECT DISTINCT postal, municipality, regional_unit, region FROM postal_codes),
demo AS (
    SELECT DISTINCT h.customer_id, h.age, h.home_location, hg.municipality AS home_municipality,
           hg.regional_unit AS home_regional_unit, hg.region AS home_region, h.work_location,
           wg.municipality AS work_municipality, wg.regional_unit AS work_regional_unit, wg.region AS work_region,
           h.gender, h.occupation, h.annual_income, h.segment, h.sms_ind,
           coalesce(list_contains(h.memberships, 'LOYALTY'), false) AS loyalty_ind, h.ibank_ind
    FROM holders h LEFT JOIN geo hg ON h.home_location = hg.postal LEFT JOIN geo wg ON h.work_location = wg.postal
),
lists AS (
    SELECT i.customer_id, string_agg(i.shopping_interests, ',' ORDER BY i.shopping_interests) AS interest_list
    FROM interests i WHERE i.customer_id IN (SELECT customer_id FROM holders) GROUP BY 1
),
rewards AS (
    SELECT CAST(strftime(transactiondate, '%Y%m%d') AS INTEGER) AS par_dt, filler_2 AS merchant_id,
           CAST(customerkey AS VARCHAR) AS customer_id,
           CASE WHEN substr(cardnumbermasked, 1, 4) IN ('4571', '5190', '5203') THEN 'Debit'
                WHEN substr(cardnumbermasked, 1, 4) IN ('4980', '5411', '5530', '4402') THEN 'Credit'
                WHEN substr(cardnumbermasked, 1, 4) IN ('5299', '4090') THEN 'Prepaid' END AS card_type,
           sum(actualcollectedpoints) AS rewarded_points, sum(amount) AS rewarded_amount,
           sum(redeempoints) AS redeemed_points, sum(redeemedamount) AS redeemed_amount
    FROM loyalty_txns
    WHERE CAST(transactiondate AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      AND filler_2 IN (SELECT merchantid FROM merchant_stores WHERE is_merchant_user)
    GROUP BY 1, 2, 3, 4
),
targets AS (
    SELECT p.promotion_id, p.merchant_id AS tenant, c.customercode,
           CAST(replace(p.startdate, '-', '') AS INTEGER) AS s, CAST(replace(p.enddate, '-', '') AS INTEGER) AS e
    FROM promotions p JOIN promotion_customers c ON c.promotion_id = p.promotion_id
),
facts AS (
    SELECT f.*, s.merchant_user_id, s.merchant_mcc
    FROM card_txns f JOIN merchant_stores s ON f.merchant_id = s.merchantid AND s.is_merchant_user AND s.country = 'GRC'
    WHERE f.par_dt BETWEEN 20240601 AND 20240630 AND f.country = 'GRC'
)
SELECT f.merchant_user_id, f.merchant_id, f.customer_id, f.number_of_transactions, f.amount, f.merchant_mcc AS mcc,
       f.ecommerce_ind, f.payment_type AS card_type, d.age,
       CASE WHEN d.age <= 24 THEN '18-24' WHEN d.age <= 40 THEN '25-40' WHEN d.age <= 56 THEN '41-56'
            WHEN d.age <= 75 THEN '57-75' WHEN d.age <= 96 THEN '76-96' END AS age_group,
       d.home_location, d.home_municipality, d.home_regional_unit, d.home_region, d.work_location,
       d.work_municipality, d.work_regional_unit, d.work_region, d.gender, d.occupation, d.annual_income, d.segment,
       d.sms_ind, coalesce(d.loyalty_ind, false) AS loyalty_ind, d.ibank_ind,
       CASE WHEN d.customer_id IS NULL THEN NULL ELSE coalesce(l.interest_list, '') END AS shopping_interests,
       coalesce(a.activity, 'other_category') AS activity, t.promotion_id,
       CAST(r.rewarded_points AS BIGINT) AS rewarded_points, CAST(r.rewarded_amount AS DECIMAL(15,2)) AS rewarded_amount,
       CAST(r.redeemed_points AS BIGINT) AS redeemed_points, CAST(r.redeemed_amount AS DECIMAL(15,2)) AS redeemed_amount,
       f.par_dt
FROM facts f
LEFT JOIN targets t ON f.merchant_user_id = t.tenant AND f.customer_id = t.customercode AND f.par_dt BETWEEN t.s AND t.e
LEFT JOIN demo d ON f.customer_id = d.customer_id
LEFT JOIN lists l ON f.customer_id = l.customer_id
LEFT JOIN activity a ON a.par_dt = f.par_dt AND a.merchant_user_id = f.merchant_user_id AND a.customer_id = f.customer_id
LEFT JOIN rewards r ON r.par_dt = f.par_dt AND r.merchant_id = f.merchant_id AND r.customer_id = f.customer_id
                   AND r.card_type = f.payment_type
