-- Completed orders, distinct customers and revenue per courier and day of order creation.
WITH o AS (
    SELECT DISTINCT id, createdat, customerid, totalprice FROM food_order
)
SELECT q.courierid, CAST(o.createdat AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(COUNT(DISTINCT o.customerid) AS BIGINT) AS customers,
       CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS revenue
FROM order_queue q JOIN o ON o.id = q.orderid
WHERE q.orderstatus = 3 AND q.courierid IS NOT NULL
GROUP BY 1, 2
