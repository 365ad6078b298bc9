-- Per day: facts with NULL or unknown customer, unknown store, NULL or unmapped MCC (DuckDB dialect).
SELECT par_dt, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM cardholders)) AS unknown_customer,
       count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchantid FROM merchant_stores)) AS unknown_store,
       count(*) FILTER (WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT mcc FROM mcc_categories)) AS unmapped_mcc,
       count(*) FILTER (WHERE mcc IS NULL) AS null_mcc
FROM card_txns GROUP BY 1
