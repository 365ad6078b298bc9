-- Monthly domestic, foreign and unknown-country spend per customer, 2024-01..2024-06 (DuckDB dialect).
SELECT CAST(par_dt // 100 AS INTEGER) AS par_ym, customer_id,
       CAST(coalesce(sum(amount) FILTER (WHERE country = 'GRC'), 0) AS DECIMAL(25,2)) AS domestic_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE country <> 'GRC'), 0) AS DECIMAL(25,2)) AS foreign_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE country IS NULL), 0) AS DECIMAL(25,2)) AS unknown_amount,
       CAST(coalesce(sum(number_of_transactions) FILTER (WHERE country <> 'GRC'), 0) AS BIGINT) AS foreign_transactions
FROM card_txns WHERE par_dt BETWEEN 20240101 AND 20240630 GROUP BY 1, 2
