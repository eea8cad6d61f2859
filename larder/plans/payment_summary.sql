-- Orders and amounts per payment status.
WITH o AS (SELECT DISTINCT id, totalprice FROM food_order)
SELECT p.paymentstatus,
       CASE p.paymentstatus WHEN -1 THEN 'error' WHEN 0 THEN 'unpaid' WHEN 1 THEN 'paid'
            WHEN 2 THEN 'processing' WHEN 3 THEN 'refunded' END AS label,
       COUNT(DISTINCT p.orderid) AS orders, CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS amount
FROM payment p JOIN o ON o.id = p.orderid
GROUP BY p.paymentstatus
