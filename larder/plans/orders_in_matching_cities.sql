-- Orders and revenue for localities whose name has the word 'обл' or 'край'.
WITH c AS (
    SELECT id, name FROM city
    WHERE list_has_any(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+'), ['обл', 'край'])
), o AS (SELECT DISTINCT id, addressid, totalprice FROM food_order)
SELECT c.id AS cityid, c.name, COUNT(*) AS orders, CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS revenue
FROM o JOIN address a ON a.id = o.addressid JOIN c ON c.id = a.cityid
GROUP BY c.id, c.name
