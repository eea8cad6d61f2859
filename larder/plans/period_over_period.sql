-- Yearly revenue with the previous present year and its revenue.
WITH orders AS (
    SELECT DISTINCT id, createdat, totalprice FROM food_order
), totals AS (
    SELECT CAST(year(createdat) AS INTEGER) AS year_game,
           CAST(SUM(totalprice) AS DECIMAL(28, 2)) AS total_points
    FROM orders GROUP BY 1
)
SELECT year_game, total_points,
       LAG(year_game) OVER (ORDER BY year_game) AS prev_year,
       LAG(total_points) OVER (ORDER BY year_game) AS prev_total
FROM totals
ORDER BY year_game
