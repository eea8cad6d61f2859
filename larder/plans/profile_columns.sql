-- Rows, nulls, distinct values, minimum and maximum of every column of every table.
SELECT "table", "column", CAST("rows" AS BIGINT) AS "rows", CAST(nulls AS BIGINT) AS nulls,
       CAST(distinct_values AS BIGINT) AS distinct_values, min_value, max_value FROM (
SELECT 'city' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM city
UNION ALL
SELECT 'city' AS "table", 'name' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(name) AS nulls,
       COUNT(DISTINCT name) AS distinct_values, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value
FROM city
UNION ALL
SELECT 'address' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'street' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(street) AS nulls,
       COUNT(DISTINCT street) AS distinct_values, CAST(MIN(street) AS VARCHAR) AS min_value, CAST(MAX(street) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'building' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(building) AS nulls,
       COUNT(DISTINCT building) AS distinct_values, CAST(MIN(building) AS VARCHAR) AS min_value, CAST(MAX(building) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'entrance' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(entrance) AS nulls,
       COUNT(DISTINCT entrance) AS distinct_values, CAST(MIN(entrance) AS VARCHAR) AS min_value, CAST(MAX(entrance) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'floor' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(floor) AS nulls,
       COUNT(DISTINCT floor) AS distinct_values, CAST(MIN(floor) AS VARCHAR) AS min_value, CAST(MAX(floor) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'flat' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(flat) AS nulls,
       COUNT(DISTINCT flat) AS distinct_values, CAST(MIN(flat) AS VARCHAR) AS min_value, CAST(MAX(flat) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'comment' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(comment) AS nulls,
       COUNT(DISTINCT comment) AS distinct_values, CAST(MIN(comment) AS VARCHAR) AS min_value, CAST(MAX(comment) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'address' AS "table", 'cityid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(cityid) AS nulls,
       COUNT(DISTINCT cityid) AS distinct_values, CAST(MIN(cityid) AS VARCHAR) AS min_value, CAST(MAX(cityid) AS VARCHAR) AS max_value
FROM address
UNION ALL
SELECT 'buyer' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'firstname' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(firstname) AS nulls,
       COUNT(DISTINCT firstname) AS distinct_values, CAST(MIN(firstname) AS VARCHAR) AS min_value, CAST(MAX(firstname) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'lastname' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(lastname) AS nulls,
       COUNT(DISTINCT lastname) AS distinct_values, CAST(MIN(lastname) AS VARCHAR) AS min_value, CAST(MAX(lastname) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'phone' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(phone) AS nulls,
       COUNT(DISTINCT phone) AS distinct_values, CAST(MIN(phone) AS VARCHAR) AS min_value, CAST(MAX(phone) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'addressid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(addressid) AS nulls,
       COUNT(DISTINCT addressid) AS distinct_values, CAST(MIN(addressid) AS VARCHAR) AS min_value, CAST(MAX(addressid) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'buyer' AS "table", 'cityid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(cityid) AS nulls,
       COUNT(DISTINCT cityid) AS distinct_values, CAST(MIN(cityid) AS VARCHAR) AS min_value, CAST(MAX(cityid) AS VARCHAR) AS max_value
FROM buyer
UNION ALL
SELECT 'courier' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM courier
UNION ALL
SELECT 'courier' AS "table", 'firstname' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(firstname) AS nulls,
       COUNT(DISTINCT firstname) AS distinct_values, CAST(MIN(firstname) AS VARCHAR) AS min_value, CAST(MAX(firstname) AS VARCHAR) AS max_value
FROM courier
UNION ALL
SELECT 'courier' AS "table", 'lastname' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(lastname) AS nulls,
       COUNT(DISTINCT lastname) AS distinct_values, CAST(MIN(lastname) AS VARCHAR) AS min_value, CAST(MAX(lastname) AS VARCHAR) AS max_value
FROM courier
UNION ALL
SELECT 'courier' AS "table", 'phone' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(phone) AS nulls,
       COUNT(DISTINCT phone) AS distinct_values, CAST(MIN(phone) AS VARCHAR) AS min_value, CAST(MAX(phone) AS VARCHAR) AS max_value
FROM courier
UNION ALL
SELECT 'courier' AS "table", 'ratingavg' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(ratingavg) AS nulls,
       COUNT(DISTINCT ratingavg) AS distinct_values, regexp_replace(CAST(MIN(ratingavg) AS VARCHAR), '\.0$', '') AS min_value, regexp_replace(CAST(MAX(ratingavg) AS VARCHAR), '\.0$', '') AS max_value
FROM courier
UNION ALL
SELECT 'courier' AS "table", 'cityid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(cityid) AS nulls,
       COUNT(DISTINCT cityid) AS distinct_values, CAST(MIN(cityid) AS VARCHAR) AS min_value, CAST(MAX(cityid) AS VARCHAR) AS max_value
FROM courier
UNION ALL
SELECT 'meal' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'name' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(name) AS nulls,
       COUNT(DISTINCT name) AS distinct_values, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'price' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(price) AS nulls,
       COUNT(DISTINCT price) AS distinct_values, CAST(MIN(price) AS VARCHAR) AS min_value, CAST(MAX(price) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'description' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(description) AS nulls,
       COUNT(DISTINCT description) AS distinct_values, CAST(MIN(description) AS VARCHAR) AS min_value, CAST(MAX(description) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'ingredients' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(ingredients) AS nulls,
       COUNT(DISTINCT ingredients) AS distinct_values, CAST(MIN(ingredients) AS VARCHAR) AS min_value, CAST(MAX(ingredients) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'volume' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(volume) AS nulls,
       COUNT(DISTINCT volume) AS distinct_values, CAST(MIN(volume) AS VARCHAR) AS min_value, CAST(MAX(volume) AS VARCHAR) AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'fats' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(fats) AS nulls,
       COUNT(DISTINCT fats) AS distinct_values, regexp_replace(CAST(MIN(fats) AS VARCHAR), '\.0$', '') AS min_value, regexp_replace(CAST(MAX(fats) AS VARCHAR), '\.0$', '') AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'carbs' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(carbs) AS nulls,
       COUNT(DISTINCT carbs) AS distinct_values, regexp_replace(CAST(MIN(carbs) AS VARCHAR), '\.0$', '') AS min_value, regexp_replace(CAST(MAX(carbs) AS VARCHAR), '\.0$', '') AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'protein' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(protein) AS nulls,
       COUNT(DISTINCT protein) AS distinct_values, regexp_replace(CAST(MIN(protein) AS VARCHAR), '\.0$', '') AS min_value, regexp_replace(CAST(MAX(protein) AS VARCHAR), '\.0$', '') AS max_value
FROM meal
UNION ALL
SELECT 'meal' AS "table", 'calories' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(calories) AS nulls,
       COUNT(DISTINCT calories) AS distinct_values, regexp_replace(CAST(MIN(calories) AS VARCHAR), '\.0$', '') AS min_value, regexp_replace(CAST(MAX(calories) AS VARCHAR), '\.0$', '') AS max_value
FROM meal
UNION ALL
SELECT 'promocode' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'code' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(code) AS nulls,
       COUNT(DISTINCT code) AS distinct_values, CAST(MIN(code) AS VARCHAR) AS min_value, CAST(MAX(code) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'discount' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(discount) AS nulls,
       COUNT(DISTINCT discount) AS distinct_values, CAST(MIN(discount) AS VARCHAR) AS min_value, CAST(MAX(discount) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'isactive' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(isactive) AS nulls,
       COUNT(DISTINCT isactive) AS distinct_values, CAST(MIN(isactive) AS VARCHAR) AS min_value, CAST(MAX(isactive) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'rules' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(rules) AS nulls,
       COUNT(DISTINCT rules) AS distinct_values, CAST(MIN(rules) AS VARCHAR) AS min_value, CAST(MAX(rules) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'validfrom' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(validfrom) AS nulls,
       COUNT(DISTINCT validfrom) AS distinct_values, CAST(MIN(validfrom) AS VARCHAR) AS min_value, CAST(MAX(validfrom) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'validuntil' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(validuntil) AS nulls,
       COUNT(DISTINCT validuntil) AS distinct_values, CAST(MIN(validuntil) AS VARCHAR) AS min_value, CAST(MAX(validuntil) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'promocode' AS "table", 'description' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(description) AS nulls,
       COUNT(DISTINCT description) AS distinct_values, CAST(MIN(description) AS VARCHAR) AS min_value, CAST(MAX(description) AS VARCHAR) AS max_value
FROM promocode
UNION ALL
SELECT 'food_order' AS "table", 'id' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(id) AS nulls,
       COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'createdat' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(createdat) AS nulls,
       COUNT(DISTINCT createdat) AS distinct_values, strftime(MIN(createdat), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(MAX(createdat), '%Y-%m-%d %H:%M:%S') AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'iscompleted' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(iscompleted) AS nulls,
       COUNT(DISTINCT iscompleted) AS distinct_values, CAST(MIN(iscompleted) AS VARCHAR) AS min_value, CAST(MAX(iscompleted) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'iscancelled' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(iscancelled) AS nulls,
       COUNT(DISTINCT iscancelled) AS distinct_values, CAST(MIN(iscancelled) AS VARCHAR) AS min_value, CAST(MAX(iscancelled) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'customerid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(customerid) AS nulls,
       COUNT(DISTINCT customerid) AS distinct_values, CAST(MIN(customerid) AS VARCHAR) AS min_value, CAST(MAX(customerid) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'addressid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(addressid) AS nulls,
       COUNT(DISTINCT addressid) AS distinct_values, CAST(MIN(addressid) AS VARCHAR) AS min_value, CAST(MAX(addressid) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'desiredtime' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(desiredtime) AS nulls,
       COUNT(DISTINCT desiredtime) AS distinct_values, strftime(MIN(desiredtime), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(MAX(desiredtime), '%Y-%m-%d %H:%M:%S') AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'comment' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(comment) AS nulls,
       COUNT(DISTINCT comment) AS distinct_values, CAST(MIN(comment) AS VARCHAR) AS min_value, CAST(MAX(comment) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'totalprice' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(totalprice) AS nulls,
       COUNT(DISTINCT totalprice) AS distinct_values, CAST(MIN(totalprice) AS VARCHAR) AS min_value, CAST(MAX(totalprice) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'food_order' AS "table", 'totaldiscount' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(totaldiscount) AS nulls,
       COUNT(DISTINCT totaldiscount) AS distinct_values, CAST(MIN(totaldiscount) AS VARCHAR) AS min_value, CAST(MAX(totaldiscount) AS VARCHAR) AS max_value
FROM food_order
UNION ALL
SELECT 'basket' AS "table", 'orderid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderid) AS nulls,
       COUNT(DISTINCT orderid) AS distinct_values, CAST(MIN(orderid) AS VARCHAR) AS min_value, CAST(MAX(orderid) AS VARCHAR) AS max_value
FROM basket
UNION ALL
SELECT 'basket' AS "table", 'mealid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(mealid) AS nulls,
       COUNT(DISTINCT mealid) AS distinct_values, CAST(MIN(mealid) AS VARCHAR) AS min_value, CAST(MAX(mealid) AS VARCHAR) AS max_value
FROM basket
UNION ALL
SELECT 'basket' AS "table", 'quantity' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(quantity) AS nulls,
       COUNT(DISTINCT quantity) AS distinct_values, CAST(MIN(quantity) AS VARCHAR) AS min_value, CAST(MAX(quantity) AS VARCHAR) AS max_value
FROM basket
UNION ALL
SELECT 'basket' AS "table", 'positionprice' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(positionprice) AS nulls,
       COUNT(DISTINCT positionprice) AS distinct_values, CAST(MIN(positionprice) AS VARCHAR) AS min_value, CAST(MAX(positionprice) AS VARCHAR) AS max_value
FROM basket
UNION ALL
SELECT 'payment' AS "table", 'orderid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderid) AS nulls,
       COUNT(DISTINCT orderid) AS distinct_values, CAST(MIN(orderid) AS VARCHAR) AS min_value, CAST(MAX(orderid) AS VARCHAR) AS max_value
FROM payment
UNION ALL
SELECT 'payment' AS "table", 'paymentstatus' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(paymentstatus) AS nulls,
       COUNT(DISTINCT paymentstatus) AS distinct_values, CAST(MIN(paymentstatus) AS VARCHAR) AS min_value, CAST(MAX(paymentstatus) AS VARCHAR) AS max_value
FROM payment
UNION ALL
SELECT 'payment' AS "table", 'recipe' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(recipe) AS nulls,
       COUNT(DISTINCT recipe) AS distinct_values, CAST(MIN(recipe) AS VARCHAR) AS min_value, CAST(MAX(recipe) AS VARCHAR) AS max_value
FROM payment
UNION ALL
SELECT 'payment' AS "table", 'date' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(date) AS nulls,
       COUNT(DISTINCT date) AS distinct_values, strftime(MIN(date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(MAX(date), '%Y-%m-%d %H:%M:%S') AS max_value
FROM payment
UNION ALL
SELECT 'feedback' AS "table", 'orderid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderid) AS nulls,
       COUNT(DISTINCT orderid) AS distinct_values, CAST(MIN(orderid) AS VARCHAR) AS min_value, CAST(MAX(orderid) AS VARCHAR) AS max_value
FROM feedback
UNION ALL
SELECT 'feedback' AS "table", 'orderrating' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderrating) AS nulls,
       COUNT(DISTINCT orderrating) AS distinct_values, CAST(MIN(orderrating) AS VARCHAR) AS min_value, CAST(MAX(orderrating) AS VARCHAR) AS max_value
FROM feedback
UNION ALL
SELECT 'feedback' AS "table", 'courierrating' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(courierrating) AS nulls,
       COUNT(DISTINCT courierrating) AS distinct_values, CAST(MIN(courierrating) AS VARCHAR) AS min_value, CAST(MAX(courierrating) AS VARCHAR) AS max_value
FROM feedback
UNION ALL
SELECT 'feedback' AS "table", 'text' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(text) AS nulls,
       COUNT(DISTINCT text) AS distinct_values, CAST(MIN(text) AS VARCHAR) AS min_value, CAST(MAX(text) AS VARCHAR) AS max_value
FROM feedback
UNION ALL
SELECT 'order_queue' AS "table", 'orderid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderid) AS nulls,
       COUNT(DISTINCT orderid) AS distinct_values, CAST(MIN(orderid) AS VARCHAR) AS min_value, CAST(MAX(orderid) AS VARCHAR) AS max_value
FROM order_queue
UNION ALL
SELECT 'order_queue' AS "table", 'estimatedtime' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(estimatedtime) AS nulls,
       COUNT(DISTINCT estimatedtime) AS distinct_values, strftime(MIN(estimatedtime), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(MAX(estimatedtime), '%Y-%m-%d %H:%M:%S') AS max_value
FROM order_queue
UNION ALL
SELECT 'order_queue' AS "table", 'orderstatus' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderstatus) AS nulls,
       COUNT(DISTINCT orderstatus) AS distinct_values, CAST(MIN(orderstatus) AS VARCHAR) AS min_value, CAST(MAX(orderstatus) AS VARCHAR) AS max_value
FROM order_queue
UNION ALL
SELECT 'order_queue' AS "table", 'courierid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(courierid) AS nulls,
       COUNT(DISTINCT courierid) AS distinct_values, CAST(MIN(courierid) AS VARCHAR) AS min_value, CAST(MAX(courierid) AS VARCHAR) AS max_value
FROM order_queue
UNION ALL
SELECT 'applied_promocode' AS "table", 'orderid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(orderid) AS nulls,
       COUNT(DISTINCT orderid) AS distinct_values, CAST(MIN(orderid) AS VARCHAR) AS min_value, CAST(MAX(orderid) AS VARCHAR) AS max_value
FROM applied_promocode
UNION ALL
SELECT 'applied_promocode' AS "table", 'promocodeid' AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(promocodeid) AS nulls,
       COUNT(DISTINCT promocodeid) AS distinct_values, CAST(MIN(promocodeid) AS VARCHAR) AS min_value, CAST(MAX(promocodeid) AS VARCHAR) AS max_value
FROM applied_promocode
)
