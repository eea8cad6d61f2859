-- Each courier's rated completed orders and mean rating per calendar month of order creation.
WITH o AS (
    SELECT DISTINCT id, createdat FROM food_order
), f AS (
    SELECT DISTINCT orderid, courierrating FROM feedback
)
SELECT q.courierid, CAST(date_trunc('month', o.createdat) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS rated_orders, AVG(f.courierrating) AS rating
FROM order_queue q JOIN f ON f.orderid = q.orderid JOIN o ON o.id = q.orderid
WHERE q.orderstatus = 3 AND q.courierid IS NOT NULL
GROUP BY 1, 2
