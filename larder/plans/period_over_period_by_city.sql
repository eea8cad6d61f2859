-- Yearly revenue per delivery city with the same city's previous present year.
WITH orders AS (
    SELECT DISTINCT id, createdat, addressid, totalprice FROM food_order
), totals AS (
    SELECT a.cityid, CAST(year(o.createdat) AS INTEGER) AS year_game,
           CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS total_points
    FROM orders o JOIN address a ON o.addressid = a.id
    GROUP BY 1, 2
)
SELECT cityid, year_game, total_points,
       LAG(year_game) OVER (PARTITION BY cityid ORDER BY year_game) AS prev_year,
       LAG(total_points) OVER (PARTITION BY cityid ORDER BY year_game) AS prev_total
FROM totals
ORDER BY cityid, year_game
