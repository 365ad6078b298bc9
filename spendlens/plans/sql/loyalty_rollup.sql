-- Daily loyalty sums per tenant store, customer key and card type, June 2024 (DuckDB dialect).
SELECT CAST(strftime(transactiondate, '%Y%m%d') AS INTEGER) AS par_dt, filler_2 AS merchant_id,
       CAST(customerkey AS VARCHAR) AS customer_id,
       CASE WHEN substr(cardnumbermasked, 1, 4) IN ('4571', '5190', '5203') THEN 'Debit'
            WHEN substr(cardnumbermasked, 1, 4) IN ('4980', '5411', '5530', '4402') THEN 'Credit'
            WHEN substr(cardnumbermasked, 1, 4) IN ('5299', '4090') THEN 'Prepaid' END AS card_type,
       CAST(sum(actualcollectedpoints) AS BIGINT) AS rewarded_points,
       CAST(sum(amount) AS DECIMAL(25,2)) AS rewarded_amount,
       CAST(sum(redeemedamount) AS DECIMAL(25,2)) AS redeemed_amount,
       CAST(sum(redeempoints) AS BIGINT) AS redeemed_points
FROM loyalty_txns
WHERE CAST(transactiondate AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  AND filler_2 IN (SELECT merchantid FROM merchant_stores WHERE is_merchant_user)
GROUP BY 1, 2, 3, 4
