-- Per tenant: customers, transactions and spend by age band and gender in June 2024 (DuckDB dialect).
WITH facts AS (
    SELECT f.*, s.merchant_user_id
    FROM card_txns f JOIN merchant_stores s
      ON f.merchant_id = s.merchantid AND s.is_merchant_user AND s.country = 'GRC'
    WHERE f.par_dt BETWEEN 20240601 AND 20240630 AND f.country = 'GRC'
),
demo AS (SELECT DISTINCT customer_id, age, gender FROM cardholders)
SELECT f.merchant_user_id,
       CASE WHEN d.age <= 24 THEN '18-24' WHEN d.age <= 40 THEN '25-40' WHEN d.age <= 56 THEN '41-56'
            WHEN d.age <= 75 THEN '57-75' WHEN d.age <= 96 THEN '76-96' END AS age_group,
       d.gender, count(DISTINCT f.customer_id) AS customers, CAST(sum(f.number_of_transactions) AS BIGINT) AS transactions,
       CAST(sum(f.amount) AS DECIMAL(25,2)) AS amount
FROM facts f LEFT JOIN demo d ON f.customer_id = d.customer_id GROUP BY 1, 2, 3
