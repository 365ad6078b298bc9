-- MCC, category and hyper-category rows of the dashboard tree (DuckDB dialect).
SELECT * FROM (SELECT DISTINCT mcc AS ID,
                      CASE WHEN description IS NULL THEN mcc ELSE mcc || ' - ' || description END AS DisplayName,
                      category AS ParentId FROM mcc_categories)
UNION ALL
SELECT * FROM (SELECT DISTINCT category, category, hyper_category FROM mcc_categories)
UNION ALL
SELECT * FROM (SELECT DISTINCT hyper_category, hyper_category, CAST(NULL AS VARCHAR) FROM mcc_categories)
