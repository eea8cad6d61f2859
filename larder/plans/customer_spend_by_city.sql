-- Customers, orders and totals per customer city in 2023.
WITH o AS (
    SELECT DISTINCT id, customerid, totalprice FROM food_order
    WHERE createdat >= TIMESTAMP '2023-01-01 00:00:00' AND createdat < TIMESTAMP '2024-01-01 00:00:00'
), g AS (
    SELECT b.cityid, COUNT(DISTINCT o.customerid) AS customers, COUNT(*) AS orders,
           CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS total
    FROM o JOIN buyer b ON b.id = o.customerid
    GROUP BY b.cityid
)
SELECT g.cityid, c.name AS city_name, g.customers, g.orders, g.total
FROM g LEFT JOIN city c ON c.id = g.cityid
