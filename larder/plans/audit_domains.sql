-- Prices below zero or null; fractions outside [0, 1] or null.
SELECT 'food_order' AS "table", 'totalprice' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CASE WHEN totalprice IS NULL THEN 'null' WHEN totalprice < 0 THEN 'below_zero' END AS problem, COUNT(*) AS "rows"
FROM food_order WHERE (CASE WHEN totalprice IS NULL THEN 'null' WHEN totalprice < 0 THEN 'below_zero' END) IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'food_order' AS "table", 'totaldiscount' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CASE WHEN totaldiscount IS NULL THEN 'null' WHEN totaldiscount < 0 THEN 'below_zero' WHEN totaldiscount > 1 THEN 'above_one' END AS problem, COUNT(*) AS "rows"
FROM food_order WHERE (CASE WHEN totaldiscount IS NULL THEN 'null' WHEN totaldiscount < 0 THEN 'below_zero' WHEN totaldiscount > 1 THEN 'above_one' END) IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'basket' AS "table", 'positionprice' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key,
       CASE WHEN positionprice IS NULL THEN 'null' WHEN positionprice < 0 THEN 'below_zero' END AS problem, COUNT(*) AS "rows"
FROM basket WHERE (CASE WHEN positionprice IS NULL THEN 'null' WHEN positionprice < 0 THEN 'below_zero' END) IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'meal' AS "table", 'price' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CASE WHEN price IS NULL THEN 'null' WHEN price < 0 THEN 'below_zero' END AS problem, COUNT(*) AS "rows"
FROM meal WHERE (CASE WHEN price IS NULL THEN 'null' WHEN price < 0 THEN 'below_zero' END) IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'promocode' AS "table", 'discount' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CASE WHEN discount IS NULL THEN 'null' WHEN NOT regexp_full_match(regexp_replace(discount, '^\s+|\s+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'not_a_number' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) < 0 THEN 'below_zero' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) > 1 THEN 'above_one' END AS problem, COUNT(*) AS "rows"
FROM promocode WHERE (CASE WHEN discount IS NULL THEN 'null' WHEN NOT regexp_full_match(regexp_replace(discount, '^\s+|\s+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'not_a_number' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) < 0 THEN 'below_zero' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) > 1 THEN 'above_one' END) IS NOT NULL GROUP BY 3, 4
