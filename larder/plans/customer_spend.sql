-- Orders and totals per customer in January 2023.
WITH o AS (
    SELECT DISTINCT id, customerid, totalprice FROM food_order
    WHERE createdat >= TIMESTAMP '2023-01-01 00:00:00' AND createdat < TIMESTAMP '2023-02-01 00:00:00'
)
SELECT customerid, COUNT(*) AS orders, CAST(SUM(totalprice) AS DECIMAL(28, 2)) AS total
FROM o GROUP BY customerid
