-- Mean courier rating over completed orders with feedback; 0 when none.
WITH f AS (SELECT DISTINCT orderid, courierrating FROM feedback),
r AS (
    SELECT q.courierid, AVG(f.courierrating) AS rating, COUNT(*) AS n
    FROM order_queue q JOIN f ON f.orderid = q.orderid
    WHERE q.orderstatus = 3 AND q.courierid IS NOT NULL
    GROUP BY q.courierid
)
SELECT c.id, CAST(COALESCE(r.rating, 0) AS DOUBLE) AS rating, CAST(COALESCE(r.n, 0) AS BIGINT) AS rated_orders
FROM courier c LEFT JOIN r ON r.courierid = c.id
