-- Yearly revenue: one row per order id, summed per calendar year of createdat.
WITH orders AS (
    SELECT DISTINCT id, createdat, totalprice FROM food_order
)
SELECT CAST(year(createdat) AS INTEGER) AS year_game,
       CAST(SUM(totalprice) AS DECIMAL(28, 2)) AS total_points
FROM orders
GROUP BY 1
ORDER BY 1
