-- Completed orders with no payment or a payment not in the paid state.
WITH o AS (SELECT DISTINCT id, totalprice FROM food_order)
SELECT q.orderid, p.paymentstatus, o.totalprice
FROM order_queue q JOIN o ON o.id = q.orderid
LEFT JOIN payment p ON p.orderid = q.orderid
WHERE q.orderstatus = 3 AND (p.paymentstatus IS NULL OR p.paymentstatus <> 1)
