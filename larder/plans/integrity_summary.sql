-- Rows breaking each declared rule, per table and rule, zero counts included.
SELECT "table", rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'city' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM city
UNION ALL
SELECT 'city' AS "table", 'not_null:name' AS rule, COUNT(*) FILTER (WHERE name IS NULL) AS violations FROM city
UNION ALL
SELECT 'city', 'length:name', COUNT(*) FILTER (WHERE length(rtrim(name, ' ')) > 100) FROM city
UNION ALL
SELECT 'city', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM city GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'city', 'unique:name', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM city WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)
UNION ALL
SELECT 'address' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS "table", 'not_null:street' AS rule, COUNT(*) FILTER (WHERE street IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS "table", 'not_null:building' AS rule, COUNT(*) FILTER (WHERE building IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS "table", 'not_null:cityid' AS rule, COUNT(*) FILTER (WHERE cityid IS NULL) AS violations FROM address
UNION ALL
SELECT 'address', 'length:street', COUNT(*) FILTER (WHERE length(rtrim(street, ' ')) > 100) FROM address
UNION ALL
SELECT 'address', 'length:building', COUNT(*) FILTER (WHERE length(rtrim(building, ' ')) > 20) FROM address
UNION ALL
SELECT 'address', 'length:entrance', COUNT(*) FILTER (WHERE length(rtrim(entrance, ' ')) > 20) FROM address
UNION ALL
SELECT 'address', 'length:floor', COUNT(*) FILTER (WHERE length(rtrim(floor, ' ')) > 20) FROM address
UNION ALL
SELECT 'address', 'length:flat', COUNT(*) FILTER (WHERE length(rtrim(flat, ' ')) > 20) FROM address
UNION ALL
SELECT 'address', 'length:comment', COUNT(*) FILTER (WHERE length(rtrim(comment, ' ')) > 500) FROM address
UNION ALL
SELECT 'address', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM address GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'address', 'foreign_key:cityid', COUNT(*) FROM address c WHERE c.cityid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
UNION ALL
SELECT 'buyer' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'not_null:firstname' AS rule, COUNT(*) FILTER (WHERE firstname IS NULL) AS violations FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'not_null:lastname' AS rule, COUNT(*) FILTER (WHERE lastname IS NULL) AS violations FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'not_null:phone' AS rule, COUNT(*) FILTER (WHERE phone IS NULL) AS violations FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'not_null:cityid' AS rule, COUNT(*) FILTER (WHERE cityid IS NULL) AS violations FROM buyer
UNION ALL
SELECT 'buyer', 'length:firstname', COUNT(*) FILTER (WHERE length(rtrim(firstname, ' ')) > 100) FROM buyer
UNION ALL
SELECT 'buyer', 'length:lastname', COUNT(*) FILTER (WHERE length(rtrim(lastname, ' ')) > 100) FROM buyer
UNION ALL
SELECT 'buyer', 'length:phone', COUNT(*) FILTER (WHERE length(rtrim(phone, ' ')) > 20) FROM buyer
UNION ALL
SELECT 'buyer', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM buyer GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'buyer', 'unique:phone', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM buyer WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1)
UNION ALL
SELECT 'buyer', 'foreign_key:cityid', COUNT(*) FROM buyer c WHERE c.cityid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
UNION ALL
SELECT 'buyer', 'foreign_key:addressid', COUNT(*) FROM buyer c WHERE c.addressid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address p WHERE p.id = c.addressid)
UNION ALL
SELECT 'courier' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier' AS "table", 'not_null:firstname' AS rule, COUNT(*) FILTER (WHERE firstname IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier' AS "table", 'not_null:lastname' AS rule, COUNT(*) FILTER (WHERE lastname IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier' AS "table", 'not_null:phone' AS rule, COUNT(*) FILTER (WHERE phone IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier' AS "table", 'not_null:ratingavg' AS rule, COUNT(*) FILTER (WHERE ratingavg IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier' AS "table", 'not_null:cityid' AS rule, COUNT(*) FILTER (WHERE cityid IS NULL) AS violations FROM courier
UNION ALL
SELECT 'courier', 'length:firstname', COUNT(*) FILTER (WHERE length(rtrim(firstname, ' ')) > 100) FROM courier
UNION ALL
SELECT 'courier', 'length:lastname', COUNT(*) FILTER (WHERE length(rtrim(lastname, ' ')) > 100) FROM courier
UNION ALL
SELECT 'courier', 'length:phone', COUNT(*) FILTER (WHERE length(rtrim(phone, ' ')) > 20) FROM courier
UNION ALL
SELECT 'courier', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM courier GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'courier', 'unique:phone', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM courier WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1)
UNION ALL
SELECT 'courier', 'foreign_key:cityid', COUNT(*) FROM courier c WHERE c.cityid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city p WHERE p.id = c.cityid)
UNION ALL
SELECT 'meal' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM meal
UNION ALL
SELECT 'meal' AS "table", 'not_null:name' AS rule, COUNT(*) FILTER (WHERE name IS NULL) AS violations FROM meal
UNION ALL
SELECT 'meal', 'length:name', COUNT(*) FILTER (WHERE length(rtrim(name, ' ')) > 100) FROM meal
UNION ALL
SELECT 'meal', 'length:description', COUNT(*) FILTER (WHERE length(rtrim(description, ' ')) > 3000) FROM meal
UNION ALL
SELECT 'meal', 'length:ingredients', COUNT(*) FILTER (WHERE length(rtrim(ingredients, ' ')) > 3000) FROM meal
UNION ALL
SELECT 'meal', 'length:volume', COUNT(*) FILTER (WHERE length(rtrim(volume, ' ')) > 50) FROM meal
UNION ALL
SELECT 'meal', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM meal GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'meal', 'ck_meal_calories_nonnegative', COUNT(*) FILTER (WHERE calories < 0) FROM meal
UNION ALL
SELECT 'meal', 'ck_meal_carbs_nonnegative', COUNT(*) FILTER (WHERE carbs < 0) FROM meal
UNION ALL
SELECT 'meal', 'ck_meal_fats_nonnegative', COUNT(*) FILTER (WHERE fats < 0) FROM meal
UNION ALL
SELECT 'meal', 'ck_meal_protein_nonnegative', COUNT(*) FILTER (WHERE protein < 0) FROM meal
UNION ALL
SELECT 'meal', 'domain:price', COUNT(*) FILTER (WHERE (CASE WHEN price IS NULL THEN 'null' WHEN price < 0 THEN 'below_zero' END) IS NOT NULL) FROM meal
UNION ALL
SELECT 'promocode' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'not_null:code' AS rule, COUNT(*) FILTER (WHERE code IS NULL) AS violations FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'not_null:isactive' AS rule, COUNT(*) FILTER (WHERE isactive IS NULL) AS violations FROM promocode
UNION ALL
SELECT 'promocode', 'length:code', COUNT(*) FILTER (WHERE length(rtrim(code, ' ')) > 50) FROM promocode
UNION ALL
SELECT 'promocode', 'length:description', COUNT(*) FILTER (WHERE length(rtrim(description, ' ')) > 3000) FROM promocode
UNION ALL
SELECT 'promocode', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM promocode GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'promocode', 'domain:discount', COUNT(*) FILTER (WHERE (CASE WHEN discount IS NULL THEN 'null' WHEN NOT regexp_full_match(regexp_replace(discount, '^\s+|\s+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'not_a_number' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) < 0 THEN 'below_zero' WHEN TRY_CAST(regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS DECIMAL(38, 18)) > 1 THEN 'above_one' END) IS NOT NULL) FROM promocode
UNION ALL
SELECT 'food_order' AS "table", 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'not_null:createdat' AS rule, COUNT(*) FILTER (WHERE createdat IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'not_null:iscompleted' AS rule, COUNT(*) FILTER (WHERE iscompleted IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'not_null:iscancelled' AS rule, COUNT(*) FILTER (WHERE iscancelled IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'not_null:customerid' AS rule, COUNT(*) FILTER (WHERE customerid IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'not_null:addressid' AS rule, COUNT(*) FILTER (WHERE addressid IS NULL) AS violations FROM food_order
UNION ALL
SELECT 'food_order', 'length:comment', COUNT(*) FILTER (WHERE length(rtrim(comment, ' ')) > 3000) FROM food_order
UNION ALL
SELECT 'food_order', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM food_order GROUP BY id HAVING COUNT(*) > 1 OR bool_or(id IS NULL))
UNION ALL
SELECT 'food_order', 'foreign_key:customerid', COUNT(*) FROM food_order c WHERE c.customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyer p WHERE p.id = c.customerid)
UNION ALL
SELECT 'food_order', 'foreign_key:addressid', COUNT(*) FROM food_order c WHERE c.addressid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address p WHERE p.id = c.addressid)
UNION ALL
SELECT 'food_order', 'domain:totalprice', COUNT(*) FILTER (WHERE (CASE WHEN totalprice IS NULL THEN 'null' WHEN totalprice < 0 THEN 'below_zero' END) IS NOT NULL) FROM food_order
UNION ALL
SELECT 'food_order', 'domain:totaldiscount', COUNT(*) FILTER (WHERE (CASE WHEN totaldiscount IS NULL THEN 'null' WHEN totaldiscount < 0 THEN 'below_zero' WHEN totaldiscount > 1 THEN 'above_one' END) IS NOT NULL) FROM food_order
UNION ALL
SELECT 'basket' AS "table", 'not_null:orderid' AS rule, COUNT(*) FILTER (WHERE orderid IS NULL) AS violations FROM basket
UNION ALL
SELECT 'basket' AS "table", 'not_null:mealid' AS rule, COUNT(*) FILTER (WHERE mealid IS NULL) AS violations FROM basket
UNION ALL
SELECT 'basket' AS "table", 'not_null:quantity' AS rule, COUNT(*) FILTER (WHERE quantity IS NULL) AS violations FROM basket
UNION ALL
SELECT 'basket', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM basket GROUP BY orderid, mealid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL OR mealid IS NULL))
UNION ALL
SELECT 'basket', 'foreign_key:orderid', COUNT(*) FROM basket c WHERE c.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
UNION ALL
SELECT 'basket', 'foreign_key:mealid', COUNT(*) FROM basket c WHERE c.mealid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meal p WHERE p.id = c.mealid)
UNION ALL
SELECT 'basket', 'ck_basket_quantity_nonnegative', COUNT(*) FILTER (WHERE quantity < 0) FROM basket
UNION ALL
SELECT 'basket', 'domain:positionprice', COUNT(*) FILTER (WHERE (CASE WHEN positionprice IS NULL THEN 'null' WHEN positionprice < 0 THEN 'below_zero' END) IS NOT NULL) FROM basket
UNION ALL
SELECT 'payment' AS "table", 'not_null:orderid' AS rule, COUNT(*) FILTER (WHERE orderid IS NULL) AS violations FROM payment
UNION ALL
SELECT 'payment' AS "table", 'not_null:paymentstatus' AS rule, COUNT(*) FILTER (WHERE paymentstatus IS NULL) AS violations FROM payment
UNION ALL
SELECT 'payment', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM payment GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL))
UNION ALL
SELECT 'payment', 'foreign_key:orderid', COUNT(*) FROM payment c WHERE c.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
UNION ALL
SELECT 'feedback' AS "table", 'not_null:orderid' AS rule, COUNT(*) FILTER (WHERE orderid IS NULL) AS violations FROM feedback
UNION ALL
SELECT 'feedback' AS "table", 'not_null:orderrating' AS rule, COUNT(*) FILTER (WHERE orderrating IS NULL) AS violations FROM feedback
UNION ALL
SELECT 'feedback' AS "table", 'not_null:courierrating' AS rule, COUNT(*) FILTER (WHERE courierrating IS NULL) AS violations FROM feedback
UNION ALL
SELECT 'feedback', 'length:text', COUNT(*) FILTER (WHERE length(rtrim(text, ' ')) > 300) FROM feedback
UNION ALL
SELECT 'feedback', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM feedback GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL))
UNION ALL
SELECT 'feedback', 'foreign_key:orderid', COUNT(*) FROM feedback c WHERE c.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
UNION ALL
SELECT 'feedback', 'ck_feedback_courierrating_nonnegative', COUNT(*) FILTER (WHERE courierrating < 0) FROM feedback
UNION ALL
SELECT 'feedback', 'ck_feedback_orderrating_nonnegative', COUNT(*) FILTER (WHERE orderrating < 0) FROM feedback
UNION ALL
SELECT 'order_queue' AS "table", 'not_null:orderid' AS rule, COUNT(*) FILTER (WHERE orderid IS NULL) AS violations FROM order_queue
UNION ALL
SELECT 'order_queue' AS "table", 'not_null:estimatedtime' AS rule, COUNT(*) FILTER (WHERE estimatedtime IS NULL) AS violations FROM order_queue
UNION ALL
SELECT 'order_queue' AS "table", 'not_null:orderstatus' AS rule, COUNT(*) FILTER (WHERE orderstatus IS NULL) AS violations FROM order_queue
UNION ALL
SELECT 'order_queue', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM order_queue GROUP BY orderid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL))
UNION ALL
SELECT 'order_queue', 'foreign_key:orderid', COUNT(*) FROM order_queue c WHERE c.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
UNION ALL
SELECT 'order_queue', 'foreign_key:courierid', COUNT(*) FROM order_queue c WHERE c.courierid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courier p WHERE p.id = c.courierid)
UNION ALL
SELECT 'applied_promocode' AS "table", 'not_null:orderid' AS rule, COUNT(*) FILTER (WHERE orderid IS NULL) AS violations FROM applied_promocode
UNION ALL
SELECT 'applied_promocode' AS "table", 'not_null:promocodeid' AS rule, COUNT(*) FILTER (WHERE promocodeid IS NULL) AS violations FROM applied_promocode
UNION ALL
SELECT 'applied_promocode', 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM applied_promocode GROUP BY orderid, promocodeid HAVING COUNT(*) > 1 OR bool_or(orderid IS NULL OR promocodeid IS NULL))
UNION ALL
SELECT 'applied_promocode', 'foreign_key:orderid', COUNT(*) FROM applied_promocode c WHERE c.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_order p WHERE p.id = c.orderid)
UNION ALL
SELECT 'applied_promocode', 'foreign_key:promocodeid', COUNT(*) FROM applied_promocode c WHERE c.promocodeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promocode p WHERE p.id = c.promocodeid)
)
