-- Nutrients of all basket lines of each customer's completed orders, per week that begins on Monday.
WITH done AS (
    SELECT DISTINCT id, customerid, CAST(date_trunc('week', createdat) AS DATE) AS week
    FROM food_order WHERE id IN (SELECT orderid FROM order_queue WHERE orderstatus = 3)
)
SELECT d.customerid, d.week, COUNT(DISTINCT d.id) AS orders,
       SUM(b.quantity * CAST(m.calories AS DOUBLE)) AS calories, SUM(b.quantity * CAST(m.fats AS DOUBLE)) AS fats,
       SUM(b.quantity * CAST(m.carbs AS DOUBLE)) AS carbs, SUM(b.quantity * CAST(m.protein AS DOUBLE)) AS protein,
       NOT bool_or(b.orderid IS NOT NULL AND (m.calories IS NULL OR m.fats IS NULL OR m.carbs IS NULL OR m.protein IS NULL)) AS complete
FROM done d LEFT JOIN basket b ON b.orderid = d.id LEFT JOIN meal m ON m.id = b.mealid
GROUP BY d.customerid, d.week
