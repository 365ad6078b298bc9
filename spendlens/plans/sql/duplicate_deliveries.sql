-- Card fact rows present more than once (all columns equal, NULLs equal), per day (DuckDB dialect).
WITH copies AS (
    SELECT merchant_id, customer_id, number_of_transactions, amount, mcc, ecommerce_ind, country, payment_type,
           par_dt, loaded_at, count(*) AS n
    FROM card_txns GROUP BY ALL HAVING count(*) > 1
)
SELECT par_dt, count(*) AS distinct_repeated, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(sum((n - 1) * amount) AS DECIMAL(25,2)) AS extra_amount
FROM copies GROUP BY 1
