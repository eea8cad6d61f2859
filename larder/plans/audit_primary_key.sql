-- Duplicate or null primary keys.
SELECT 'city' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM city GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'address' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM address GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'buyer' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'courier' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'meal' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'promocode' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM promocode GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'food_order' AS "table", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL)
UNION ALL
SELECT 'basket' AS "table", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM basket GROUP BY orderid, mealid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL OR mealid IS NULL)
UNION ALL
SELECT 'payment' AS "table", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM payment GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL)
UNION ALL
SELECT 'feedback' AS "table", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL)
UNION ALL
SELECT 'order_queue' AS "table", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM order_queue GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL)
UNION ALL
SELECT 'applied_promocode' AS "table", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(promocodeid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM applied_promocode GROUP BY orderid, promocodeid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL OR promocodeid IS NULL)
