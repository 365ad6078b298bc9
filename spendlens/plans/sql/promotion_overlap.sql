-- Pairs of one tenant's promotions sharing days, with shared targeted customers (DuckDB dialect).
WITH p AS (
    SELECT promotion_id, merchant_id, CAST(startdate AS DATE) AS s, CAST(enddate AS DATE) AS e
    FROM promotions WHERE startdate IS NOT NULL AND enddate IS NOT NULL AND CAST(startdate AS DATE) <= CAST(enddate AS DATE)
),
t AS (SELECT DISTINCT promotion_id, customercode FROM promotion_customers)
SELECT a.merchant_id AS merchant_user_id, a.promotion_id AS promotion_a, b.promotion_id AS promotion_b,
       CAST(datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INTEGER) AS overlap_days,
       (SELECT count(*) FROM t ta JOIN t tb ON ta.customercode = tb.customercode
        WHERE ta.promotion_id = a.promotion_id AND tb.promotion_id = b.promotion_id) AS shared_customers
FROM p a JOIN p b ON a.merchant_id = b.merchant_id AND a.promotion_id < b.promotion_id AND a.s <= b.e AND b.s <= a.e
