-- Dashboard filter values stamped 2024-07-01 (DuckDB dialect).
WITH branches AS (
    SELECT DISTINCT 'location_tree' AS filter_id, municipality AS filter_value_id, 'home or work location' AS d,
           municipality AS v, 'ΠΕ ' || regional_unit AS parent, true AS greek, NULL::VARCHAR AS tenant FROM postal_codes
    UNION ALL
    SELECT DISTINCT 'location_tree', 'ΠΕ ' || regional_unit, 'home or work location', regional_unit, region, true, NULL
    FROM postal_codes
    UNION ALL
    SELECT DISTINCT 'location_tree', region, 'home or work location', region, NULL, true, NULL FROM postal_codes
    UNION ALL
    SELECT DISTINCT 'store', store_id, 'stores', trim(name), NULL, false, internal_code
    FROM portal_stores WHERE status = 'Active'
    UNION ALL
    SELECT 'promotion', promotion_id, 'promotions', name || ',' || startdate, NULL, false, merchant_id
    FROM promotions WHERE status = 'Completed'
    UNION ALL
    SELECT DISTINCT 'shopint', sector, 'shopping interests',
           CASE hyper_category
               WHEN 'Automotive & Fuel Products' THEN 'Αυτοκίνητο & Καύσιμα'
               WHEN 'Education' THEN 'Εκπαίδευση'
               WHEN 'Fashion, Cosmetics & Jewelry' THEN 'Ένδυση, Ομορφιά & Κόσμημα'
               WHEN 'Electronics & Household Appliances' THEN 'Ηλεκτρονικά & Οικιακές Συσκευές'
               WHEN 'Pets' THEN 'Κατοικίδια'
               WHEN 'Toys' THEN 'Παιχνίδια'
               WHEN 'Wellness & Personal Care' THEN 'Προσωπική Φροντίδα'
               WHEN 'Home & Garden' THEN 'Σπίτι & Κήπος'
               WHEN 'Travel & Transportation' THEN 'Ταξίδι & Μεταφορικά Μέσα'
               WHEN 'Telecommunication' THEN 'Τηλεπικοινωνίες'
               WHEN 'Tourism' THEN 'Τουρισμός'
               WHEN 'Food & Drinks' THEN 'Τρόφιμα, Ποτά & Supermarket'
               WHEN 'Restaurants, Bars, Fast Food & Coffee' THEN 'Υπηρεσίες Εστίασης'
               WHEN 'Health & Medical Care' THEN 'Υπηρεσίες Υγείας'
               WHEN 'Entertainment & Hobbies' THEN 'Ψυχαγωγία & Hobbies' END,
           NULL, true, NULL FROM mcc_categories
    UNION ALL
    SELECT DISTINCT 'locm', municipality, 'municipality', municipality, NULL, true, NULL FROM postal_codes
    UNION ALL
    SELECT DISTINCT 'locru', regional_unit, 'regional_unit', regional_unit, NULL, true, NULL FROM postal_codes
    UNION ALL
    SELECT DISTINCT 'locr', region, 'region', region, NULL, true, NULL FROM postal_codes
)
SELECT filter_id, filter_value_id, d AS filter_category_description, v AS filter_value_description,
       parent AS parent_filter_id, greek AS greek_ind, tenant AS merchant_user_id,
       TIMESTAMP '2024-07-01 00:00:00' AS c_timestamp
FROM branches WHERE filter_value_id IS NOT NULL
