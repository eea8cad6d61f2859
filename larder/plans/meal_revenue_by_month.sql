-- Basket lines, quantity and line revenue per menu item and calendar month of the order.
WITH o AS (
    SELECT DISTINCT id, createdat FROM food_order
), r AS (
    SELECT b.mealid, CAST(date_trunc('month', o.createdat) AS DATE) AS month,
           CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(b.quantity) AS BIGINT) AS quantity,
           CAST(SUM(b.quantity * b.positionprice) AS DECIMAL(28, 2)) AS revenue
    FROM basket b JOIN o ON o.id = b.orderid
    GROUP BY 1, 2
)
SELECT r.mealid, m.name, r.month, r.lines, r.quantity, r.revenue
FROM r LEFT JOIN meal m ON m.id = r.mealid
