-- Text longer than the declared limit, trailing spaces not counted.
SELECT 'city' AS "table", 'name' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(name, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM city WHERE length(rtrim(name, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'street' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(street, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(street, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'building' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(building, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(building, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'entrance' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(entrance, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(entrance, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'floor' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(floor, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(floor, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'flat' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(flat, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(flat, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'address' AS "table", 'comment' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(comment, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM address WHERE length(rtrim(comment, ' ')) > 500 GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'firstname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(firstname, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM buyer WHERE length(rtrim(firstname, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'lastname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(lastname, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM buyer WHERE length(rtrim(lastname, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'buyer' AS "table", 'phone' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(phone, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM buyer WHERE length(rtrim(phone, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'firstname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(firstname, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM courier WHERE length(rtrim(firstname, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'lastname' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(lastname, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM courier WHERE length(rtrim(lastname, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'courier' AS "table", 'phone' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(phone, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM courier WHERE length(rtrim(phone, ' ')) > 20 GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'name' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(name, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM meal WHERE length(rtrim(name, ' ')) > 100 GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'description' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(description, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM meal WHERE length(rtrim(description, ' ')) > 3000 GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'ingredients' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(ingredients, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM meal WHERE length(rtrim(ingredients, ' ')) > 3000 GROUP BY 3
UNION ALL
SELECT 'meal' AS "table", 'volume' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(volume, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM meal WHERE length(rtrim(volume, ' ')) > 50 GROUP BY 3
UNION ALL
SELECT 'promocode' AS "table", 'code' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(code, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM promocode WHERE length(rtrim(code, ' ')) > 50 GROUP BY 3
UNION ALL
SELECT 'promocode' AS "table", 'description' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(description, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM promocode WHERE length(rtrim(description, ' ')) > 3000 GROUP BY 3
UNION ALL
SELECT 'food_order' AS "table", 'comment' AS "column", COALESCE(CAST(id AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(comment, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM food_order WHERE length(rtrim(comment, ' ')) > 3000 GROUP BY 3
UNION ALL
SELECT 'feedback' AS "table", 'text' AS "column", COALESCE(CAST(orderid AS VARCHAR), '\N') AS row_key,
       CAST(MAX(length(rtrim(text, ' '))) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM feedback WHERE length(rtrim(text, ' ')) > 300 GROUP BY 3
