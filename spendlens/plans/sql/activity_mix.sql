-- Per tenant and day of June 2024: frequent and less frequent customers (DuckDB dialect).
WITH tenants AS (
    SELECT DISTINCT merchantid, merchant_user_id FROM merchant_stores WHERE merchant_user_id IS NOT NULL
),
days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS par_dt,
           CAST(strftime(d - INTERVAL 6 MONTH, '%Y%m%d') AS INTEGER) AS from_dt
    FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) r(d)
),
counts AS (
    SELECT d.par_dt, t.merchant_user_id, f.customer_id, sum(f.number_of_transactions) AS c
    FROM days d JOIN card_txns f ON f.par_dt BETWEEN d.from_dt AND d.par_dt
    JOIN tenants t ON f.merchant_id = t.merchantid GROUP BY 1, 2, 3
),
thresholds AS (
    SELECT par_dt, merchant_user_id, sum(c) AS total, count(DISTINCT customer_id) AS n FROM counts GROUP BY 1, 2
),
labels AS (
    SELECT c.merchant_user_id, c.par_dt, coalesce(c.c > t.total / t.n, false) AS is_frequent
    FROM counts c JOIN thresholds t USING (par_dt, merchant_user_id) WHERE c.customer_id IS NOT NULL AND t.n > 0
)
SELECT merchant_user_id, par_dt, count(*) FILTER (WHERE is_frequent) AS frequent,
       count(*) FILTER (WHERE NOT is_frequent) AS less_frequent,
       count(*) FILTER (WHERE is_frequent) / count(*) AS frequent_share
FROM labels GROUP BY 1, 2
