-- Repeated values of unique columns; nulls never collide.
SELECT 'city' AS "table", 'name' AS "column", CAST(name AS VARCHAR) AS value, COUNT(*) AS "rows"
FROM city WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'buyer' AS "table", 'phone' AS "column", CAST(phone AS VARCHAR) AS value, COUNT(*) AS "rows"
FROM buyer WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
UNION ALL
SELECT 'courier' AS "table", 'phone' AS "column", CAST(phone AS VARCHAR) AS value, COUNT(*) AS "rows"
FROM courier WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
