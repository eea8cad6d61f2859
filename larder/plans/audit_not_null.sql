-- Nulls in required columns, per table, column and row key.
SELECT 'city' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM city WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'city' AS "table", 'name' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM city WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM address WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'street' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM address WHERE street IS NULL GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'building' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM address WHERE building IS NULL GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'cityid' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM address WHERE cityid IS NULL GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'firstname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer WHERE firstname IS NULL GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'lastname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer WHERE lastname IS NULL GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'phone' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer WHERE phone IS NULL GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'cityid' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM buyer WHERE cityid IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'firstname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE firstname IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'lastname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE lastname IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'phone' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE phone IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'ratingavg' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE ratingavg IS NULL GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'cityid' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM courier WHERE cityid IS NULL GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'name' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM meal WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'promocode' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM promocode WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'promocode' AS "table", 'code' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM promocode WHERE code IS NULL GROUP BY 3
UNION ALL
SELECT 'promocode' AS "table", 'isactive' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM promocode WHERE isactive IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'id' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE id IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'createdat' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE createdat IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'iscompleted' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE iscompleted IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'iscancelled' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE iscancelled IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'customerid' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE customerid IS NULL GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'addressid' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM food_order WHERE addressid IS NULL GROUP BY 3
UNION ALL
SELECT 'basket' AS "table", 'orderid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM basket WHERE orderid IS NULL GROUP BY 3
UNION ALL
SELECT 'basket' AS "table", 'mealid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM basket WHERE mealid IS NULL GROUP BY 3
UNION ALL
SELECT 'basket' AS "table", 'quantity' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(mealid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM basket WHERE quantity IS NULL GROUP BY 3
UNION ALL
SELECT 'payment' AS "table", 'orderid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM payment WHERE orderid IS NULL GROUP BY 3
UNION ALL
SELECT 'payment' AS "table", 'paymentstatus' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM payment WHERE paymentstatus IS NULL GROUP BY 3
UNION ALL
SELECT 'feedback' AS "table", 'orderid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback WHERE orderid IS NULL GROUP BY 3
UNION ALL
SELECT 'feedback' AS "table", 'orderrating' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback WHERE orderrating IS NULL GROUP BY 3
UNION ALL
SELECT 'feedback' AS "table", 'courierrating' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM feedback WHERE courierrating IS NULL GROUP BY 3
UNION ALL
SELECT 'order_queue' AS "table", 'orderid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM order_queue WHERE orderid IS NULL GROUP BY 3
UNION ALL
SELECT 'order_queue' AS "table", 'estimatedtime' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM order_queue WHERE estimatedtime IS NULL GROUP BY 3
UNION ALL
SELECT 'order_queue' AS "table", 'orderstatus' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM order_queue WHERE orderstatus IS NULL GROUP BY 3
UNION ALL
SELECT 'applied_promocode' AS "table", 'orderid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(promocodeid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM applied_promocode WHERE orderid IS NULL GROUP BY 3
UNION ALL
SELECT 'applied_promocode' AS "table", 'promocodeid' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') || '|' || COALESCE(CAST(promocodeid AS VARCHAR), '\N') AS row_key, COUNT(*) AS "rows"
FROM applied_promocode WHERE promocodeid IS NULL GROUP BY 3
