-- June 2024 spend by home region, regional unit and municipality with subtotals (DuckDB dialect).
WITH mt AS (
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
    holders AS (SELECT DISTINCT * FROM cardholders),
    geo AS (SELECT DISTINCT postal, municipality, regional_unit, region FROM postal_codes),
    demo AS (
        SELECT DISTINCT h.customer_id, h.age, h.home_location, hg.municipality AS home_municipality,
               hg.regional_unit AS home_regional_unit, hg.region AS home_region, h.work_location,
               wg.municipality AS work_municipality, wg.regional_unit AS work_regional_unit, wg.region AS work_region,
               h.gender, h.occupation, h.annual_income, h.segment
        FROM holders h LEFT JOIN geo hg ON h.home_location = hg.postal LEFT JOIN geo wg ON h.work_location = wg.postal
    ),
    lists AS (
        SELECT i.customer_id, string_agg(i.shopping_interests, ',' ORDER BY i.shopping_interests) AS interest_list
        FROM interests i WHERE i.customer_id IN (SELECT customer_id FROM holders) GROUP BY 1
    ),
    store_retailers AS (
        SELECT s.merchantid, r.retailer, r.brand
        FROM (SELECT DISTINCT merchantid, retailer_info_id FROM merchant_stores) s
        LEFT JOIN retailer_info r ON s.retailer_info_id = r.uuid
    )
    SELECT f.merchant_id, f.customer_id, f.number_of_transactions, f.amount, f.mcc, f.ecommerce_ind, f.country,
           f.payment_type AS card_type, d.age,
           CASE WHEN d.age <= 24 THEN '18-24' WHEN d.age <= 40 THEN '25-40' WHEN d.age <= 56 THEN '41-56'
                WHEN d.age <= 75 THEN '57-75' WHEN d.age <= 96 THEN '76-96' END AS age_group,
           d.home_location, d.home_municipality, d.home_regional_unit, d.home_region, d.work_location,
           d.work_municipality, d.work_regional_unit, d.work_region, d.gender, d.occupation, d.annual_income, d.segment,
           CASE WHEN l.interest_list IS NULL OR l.interest_list = '' THEN 'other_category' ELSE l.interest_list END
               AS shopping_interests,
           sr.retailer, sr.brand, f.par_dt
    FROM card_txns f
    LEFT JOIN demo d ON f.customer_id = d.customer_id
    LEFT JOIN lists l ON f.customer_id = l.customer_id
    LEFT JOIN store_retailers sr ON f.merchant_id = sr.merchantid
    WHERE f.par_dt BETWEEN 20240601 AND 20240630
)
SELECT CAST(CASE WHEN GROUPING(home_municipality) = 0 THEN 3 WHEN GROUPING(home_regional_unit) = 0 THEN 2
                 WHEN GROUPING(home_region) = 0 THEN 1 ELSE 0 END AS INTEGER) AS level,
       home_region, home_regional_unit, home_municipality, CAST(sum(amount) AS DECIMAL(25,2)) AS amount,
       CAST(sum(number_of_transactions) AS BIGINT) AS transactions, count(DISTINCT customer_id) AS customers
FROM mt GROUP BY ROLLUP (home_region, home_regional_unit, home_municipality)
