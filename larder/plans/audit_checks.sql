-- Values below zero in columns checked to be non-negative.
SELECT 'ck_meal_calories_nonnegative' AS rule, COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE calories < 0 GROUP BY 2
UNION ALL
SELECT 'ck_meal_carbs_nonnegative' AS rule, COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE carbs < 0 GROUP BY 2
UNION ALL
SELECT 'ck_meal_fats_nonnegative' AS rule, COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE fats < 0 GROUP BY 2
UNION ALL
SELECT 'ck_meal_protein_nonnegative' AS rule, COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE protein < 0 GROUP BY 2
UNION ALL
SELECT 'ck_basket_quantity_nonnegative' AS rule, COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM basket WHERE quantity < 0 GROUP BY 2
UNION ALL
SELECT 'ck_feedback_courierrating_nonnegative' AS rule, COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback WHERE courierrating < 0 GROUP BY 2
UNION ALL
SELECT 'ck_feedback_orderrating_nonnegative' AS rule, COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback WHERE orderrating < 0 GROUP BY 2
