-- References to parent rows that do not exist.
SELECT 'address' AS child_table, 'cityid' AS "column", CAST(c.cityid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM address c WHERE c.cityid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
GROUP BY c.cityid
UNION ALL
SELECT 'buyer' AS child_table, 'cityid' AS "column", CAST(c.cityid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM buyer c WHERE c.cityid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
GROUP BY c.cityid
UNION ALL
SELECT 'buyer' AS child_table, 'addressid' AS "column", CAST(c.addressid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM buyer c WHERE c.addressid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM address p WHERE p.id = c.addressid)
GROUP BY c.addressid
UNION ALL
SELECT 'courier' AS child_table, 'cityid' AS "column", CAST(c.cityid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM courier c WHERE c.cityid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
GROUP BY c.cityid
UNION ALL
SELECT 'food_order' AS child_table, 'customerid' AS "column", CAST(c.customerid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM food_order c WHERE c.customerid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM buyer p WHERE p.id = c.customerid)
GROUP BY c.customerid
UNION ALL
SELECT 'food_order' AS child_table, 'addressid' AS "column", CAST(c.addressid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM food_order c WHERE c.addressid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM address p WHERE p.id = c.addressid)
GROUP BY c.addressid
UNION ALL
SELECT 'basket' AS child_table, 'orderid' AS "column", CAST(c.orderid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM basket c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
GROUP BY c.orderid
UNION ALL
SELECT 'basket' AS child_table, 'mealid' AS "column", CAST(c.mealid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM basket c WHERE c.mealid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM meal p WHERE p.id = c.mealid)
GROUP BY c.mealid
UNION ALL
SELECT 'payment' AS child_table, 'orderid' AS "column", CAST(c.orderid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM payment c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
GROUP BY c.orderid
UNION ALL
SELECT 'feedback' AS child_table, 'orderid' AS "column", CAST(c.orderid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM feedback c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
GROUP BY c.orderid
UNION ALL
SELECT 'order_queue' AS child_table, 'orderid' AS "column", CAST(c.orderid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM order_queue c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
GROUP BY c.orderid
UNION ALL
SELECT 'order_queue' AS child_table, 'courierid' AS "column", CAST(c.courierid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM order_queue c WHERE c.courierid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM courier p WHERE p.id = c.courierid)
GROUP BY c.courierid
UNION ALL
SELECT 'applied_promocode' AS child_table, 'orderid' AS "column", CAST(c.orderid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM applied_promocode c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
GROUP BY c.orderid
UNION ALL
SELECT 'applied_promocode' AS child_table, 'promocodeid' AS "column", CAST(c.promocodeid AS BIGINT) AS value, COUNT(*) AS "rows"
FROM applied_promocode c WHERE c.promocodeid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM promocode p WHERE p.id = c.promocodeid)
GROUP BY c.promocodeid
