-- Customer snapshot of 2024-06 with geography and interests (DuckDB dialect).
-- Shares are computed in integer hundredths of a percent with half-up rounding.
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
geo AS (SELECT DISTINCT postal, municipality, regional_unit, region FROM postal_codes),
holders AS (SELECT DISTINCT * FROM cardholders)
SELECT DISTINCT 202406 AS par_ym, h.customer_id, h.age, h.home_location, hg.municipality AS home_municipality,
       hg.regional_unit AS home_regional_unit, hg.region AS home_region, h.work_location,
       wg.municipality AS work_municipality, wg.regional_unit AS work_regional_unit, wg.region AS work_region,
       h.gender, h.occupation, h.annual_income, h.segment, h.sms_ind, h.email_ind, h.addr_ind, h.memberships,
       h.ibank_ind, i.shopping_interests, h.age_range_cat
FROM holders h
LEFT JOIN geo hg ON h.home_location = hg.postal
LEFT JOIN geo wg ON h.work_location = wg.postal
LEFT JOIN interests i ON h.customer_id = i.customer_id
