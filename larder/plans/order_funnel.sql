-- Orders per month by the statuses in their log.
WITH o AS (
    SELECT DISTINCT id, CAST(date_trunc('month', createdat) AS DATE) AS month FROM food_order
), r AS (
    SELECT month, id IN (SELECT orderid FROM order_status_log WHERE status = 1) AS p,
           id IN (SELECT orderid FROM order_status_log WHERE status = 2) AS d,
           id IN (SELECT orderid FROM order_status_log WHERE status = 3) AS f,
           id IN (SELECT orderid FROM order_status_log WHERE status = 4) AS c
    FROM o
)
SELECT month, COUNT(*) AS orders, COUNT(*) FILTER (p) AS preparing, COUNT(*) FILTER (d) AS delivering,
       COUNT(*) FILTER (f) AS completed, COUNT(*) FILTER (c) AS cancelled,
       COUNT(*) FILTER (c AND NOT p AND NOT d) AS lost_waiting, COUNT(*) FILTER (c AND p AND NOT d) AS lost_preparing,
       COUNT(*) FILTER (c AND d) AS lost_delivering
FROM r GROUP BY month
