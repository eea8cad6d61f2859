-- Rows read and rows breaking at least one rule, per table; accepted when none.
SELECT "table", CAST(rows_read AS BIGINT) AS rows_read, CAST(bad_rows AS BIGINT) AS bad_rows, bad_rows = 0 AS accepted FROM (
SELECT 'city' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR name IS NULL
        OR COALESCE(length(rtrim(name, ' ')) > 100, FALSE)
        OR (id) IN (SELECT (id) FROM city GROUP BY id HAVING COUNT(*) > 1)
        OR name IN (SELECT name FROM city WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)) AS bad_rows
FROM city AS x
UNION ALL
SELECT 'address' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR street IS NULL
        OR building IS NULL
        OR cityid IS NULL
        OR COALESCE(length(rtrim(street, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(building, ' ')) > 20, FALSE)
        OR COALESCE(length(rtrim(entrance, ' ')) > 20, FALSE)
        OR COALESCE(length(rtrim(floor, ' ')) > 20, FALSE)
        OR COALESCE(length(rtrim(flat, ' ')) > 20, FALSE)
        OR COALESCE(length(rtrim(comment, ' ')) > 500, FALSE)
        OR (id) IN (SELECT (id) FROM address GROUP BY id HAVING COUNT(*) > 1)
        OR (cityid IS NOT NULL AND cityid NOT IN (SELECT id FROM city WHERE id IS NOT NULL))) AS bad_rows
FROM address AS x
UNION ALL
SELECT 'buyer' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR firstname IS NULL
        OR lastname IS NULL
        OR phone IS NULL
        OR cityid IS NULL
        OR COALESCE(length(rtrim(firstname, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(lastname, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(phone, ' ')) > 20, FALSE)
        OR (id) IN (SELECT (id) FROM buyer GROUP BY id HAVING COUNT(*) > 1)
        OR phone IN (SELECT phone FROM buyer WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1)
        OR (cityid IS NOT NULL AND cityid NOT IN (SELECT id FROM city WHERE id IS NOT NULL))
        OR (addressid IS NOT NULL AND addressid NOT IN (SELECT id FROM address WHERE id IS NOT NULL))) AS bad_rows
FROM buyer AS x
UNION ALL
SELECT 'courier' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR firstname IS NULL
        OR lastname IS NULL
        OR phone IS NULL
        OR ratingavg IS NULL
        OR cityid IS NULL
        OR COALESCE(length(rtrim(firstname, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(lastname, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(phone, ' ')) > 20, FALSE)
        OR (id) IN (SELECT (id) FROM courier GROUP BY id HAVING COUNT(*) > 1)
        OR phone IN (SELECT phone FROM courier WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1)
        OR (cityid IS NOT NULL AND cityid NOT IN (SELECT id FROM city WHERE id IS NOT NULL))) AS bad_rows
FROM courier AS x
UNION ALL
SELECT 'meal' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR name IS NULL
        OR COALESCE(length(rtrim(name, ' ')) > 100, FALSE)
        OR COALESCE(length(rtrim(description, ' ')) > 3000, FALSE)
        OR COALESCE(length(rtrim(ingredients, ' ')) > 3000, FALSE)
        OR COALESCE(length(rtrim(volume, ' ')) > 50, FALSE)
        OR COALESCE(calories < 0, FALSE)
        OR COALESCE(carbs < 0, FALSE)
        OR COALESCE(fats < 0, FALSE)
        OR COALESCE(protein < 0, FALSE)
        OR (CASE WHEN price IS NULL THEN 'null' WHEN price < 0 THEN 'below_zero' END) IS NOT NULL
        OR (id) IN (SELECT (id) FROM meal GROUP BY id HAVING COUNT(*) > 1)) AS bad_rows
FROM meal AS x
UNION ALL
SELECT 'promocode' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR code IS NULL
        OR isactive IS NULL
        OR COALESCE(length(rtrim(code, ' ')) > 50, FALSE)
        OR COALESCE(length(rtrim(description, ' ')) > 3000, FALSE)
        OR (CASE WHEN discount IS NULL THEN 'null' WHEN NOT regexp_full_match(regexp_replace(discount, '^\s+|\s+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'not_a_number' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) < 0 THEN 'below_zero' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) > 1 THEN 'above_one' END) IS NOT NULL
        OR NOT COALESCE(regexp_full_match(regexp_replace(discount, '^\s+|\s+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) >= 0 AND TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) <= 1, FALSE)
        OR NOT (validfrom IS NULL OR (regexp_full_match(validfrom, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(validfrom, '%Y-%m-%d %H:%M') IS NOT NULL))
        OR NOT (validuntil IS NULL OR (regexp_full_match(validuntil, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(validuntil, '%Y-%m-%d %H:%M') IS NOT NULL))
        OR (id) IN (SELECT (id) FROM promocode GROUP BY id HAVING COUNT(*) > 1)) AS bad_rows
FROM promocode AS x
UNION ALL
SELECT 'food_order' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE id IS NULL
        OR createdat IS NULL
        OR iscompleted IS NULL
        OR iscancelled IS NULL
        OR customerid IS NULL
        OR addressid IS NULL
        OR COALESCE(length(rtrim(comment, ' ')) > 3000, FALSE)
        OR (CASE WHEN totalprice IS NULL THEN 'null' WHEN totalprice < 0 THEN 'below_zero' END) IS NOT NULL
        OR (CASE WHEN totaldiscount IS NULL THEN 'null' WHEN totaldiscount < 0 THEN 'below_zero' WHEN totaldiscount > 1 THEN 'above_one' END) IS NOT NULL
        OR (id) IN (SELECT (id) FROM food_order GROUP BY id HAVING COUNT(*) > 1)
        OR (customerid IS NOT NULL AND customerid NOT IN (SELECT id FROM buyer WHERE id IS NOT NULL))
        OR (addressid IS NOT NULL AND addressid NOT IN (SELECT id FROM address WHERE id IS NOT NULL))) AS bad_rows
FROM food_order AS x
UNION ALL
SELECT 'basket' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE orderid IS NULL
        OR mealid IS NULL
        OR quantity IS NULL
        OR COALESCE(quantity < 0, FALSE)
        OR (CASE WHEN positionprice IS NULL THEN 'null' WHEN positionprice < 0 THEN 'below_zero' END) IS NOT NULL
        OR (orderid, mealid) IN (SELECT (orderid, mealid) FROM basket GROUP BY orderid, mealid HAVING COUNT(*) > 1)
        OR (orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM food_order WHERE id IS NOT NULL))
        OR (mealid IS NOT NULL AND mealid NOT IN (SELECT id FROM meal WHERE id IS NOT NULL))) AS bad_rows
FROM basket AS x
UNION ALL
SELECT 'payment' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE orderid IS NULL
        OR paymentstatus IS NULL
        OR (orderid) IN (SELECT (orderid) FROM payment GROUP BY orderid HAVING COUNT(*) > 1)
        OR (orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM food_order WHERE id IS NOT NULL))) AS bad_rows
FROM payment AS x
UNION ALL
SELECT 'feedback' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE orderid IS NULL
        OR orderrating IS NULL
        OR courierrating IS NULL
        OR COALESCE(length(rtrim(text, ' ')) > 300, FALSE)
        OR COALESCE(courierrating < 0, FALSE)
        OR COALESCE(orderrating < 0, FALSE)
        OR (orderid) IN (SELECT (orderid) FROM feedback GROUP BY orderid HAVING COUNT(*) > 1)
        OR (orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM food_order WHERE id IS NOT NULL))) AS bad_rows
FROM feedback AS x
UNION ALL
SELECT 'order_queue' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE orderid IS NULL
        OR estimatedtime IS NULL
        OR orderstatus IS NULL
        OR (orderid) IN (SELECT (orderid) FROM order_queue GROUP BY orderid HAVING COUNT(*) > 1)
        OR (orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM food_order WHERE id IS NOT NULL))
        OR (courierid IS NOT NULL AND courierid NOT IN (SELECT id FROM courier WHERE id IS NOT NULL))) AS bad_rows
FROM order_queue AS x
UNION ALL
SELECT 'applied_promocode' AS "table", COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE orderid IS NULL
        OR promocodeid IS NULL
        OR (orderid, promocodeid) IN (SELECT (orderid, promocodeid) FROM applied_promocode GROUP BY orderid, promocodeid HAVING COUNT(*) > 1)
        OR (orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM food_order WHERE id IS NOT NULL))
        OR (promocodeid IS NOT NULL AND promocodeid NOT IN (SELECT id FROM promocode WHERE id IS NOT NULL))) AS bad_rows
FROM applied_promocode AS x
)
