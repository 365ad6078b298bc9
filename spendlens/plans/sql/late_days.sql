-- Past days with rows loaded since 2024-06-01 (DuckDB dialect).
SELECT par_dt, par_dt // 100 AS month, count(*) AS late_rows, CAST(sum(amount) AS DECIMAL(25,2)) AS late_amount,
       max(loaded_at) AS last_loaded_at
FROM card_txns WHERE loaded_at >= TIMESTAMP '2024-06-01 00:00:00' AND par_dt < 20240601 GROUP BY 1
