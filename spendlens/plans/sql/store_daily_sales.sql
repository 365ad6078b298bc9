-- Daily sales per store over all days (DuckDB dialect).
SELECT merchant_id, par_dt, CAST(sum(number_of_transactions) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(25,2)) AS amount, count(DISTINCT customer_id) AS customers,
       CAST(sum(CASE WHEN ecommerce_ind THEN number_of_transactions END) AS BIGINT) AS online_transactions
FROM card_txns GROUP BY 1, 2
