-- Tracking view of each queued order.
WITH o AS (SELECT DISTINCT id, createdat FROM food_order)
SELECT q.orderid, o.createdat, q.orderstatus,
       CASE q.orderstatus WHEN 0 THEN 'awaiting confirmation' WHEN 1 THEN 'preparing'
            WHEN 2 THEN 'delivering' WHEN 3 THEN 'completed' WHEN 4 THEN 'cancelled' END AS status_label,
       q.estimatedtime, q.courierid, c.firstname AS courier_firstname, c.lastname AS courier_lastname
FROM order_queue q JOIN o ON o.id = q.orderid
LEFT JOIN courier c ON c.id = q.courierid
