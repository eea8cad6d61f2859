-- Daily order counts and revenue, each order id once.
WITH o AS (SELECT DISTINCT id, createdat, totalprice FROM food_order)
SELECT CAST(createdat AS DATE) AS day, COUNT(*) AS orders, CAST(SUM(totalprice) AS DECIMAL(28, 2)) AS revenue
FROM o GROUP BY 1
