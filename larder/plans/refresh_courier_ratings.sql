-- Couriers with ratings recomputed from feedback on their completed orders.
WITH f AS (SELECT DISTINCT orderid, courierrating FROM feedback),
r AS (
    SELECT q.courierid, AVG(f.courierrating) AS rating
    FROM order_queue q JOIN f ON f.orderid = q.orderid
    WHERE q.orderstatus = 3 AND q.courierid IS NOT NULL
    GROUP BY q.courierid
)
SELECT c.id, c.firstname, c.lastname, c.phone, CAST(COALESCE(r.rating, 0) AS FLOAT) AS ratingavg, c.cityid
FROM courier c LEFT JOIN r ON r.courierid = c.id
