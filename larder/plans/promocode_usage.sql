-- Orders, distinct customers and revenue per promotion and calendar month of the order.
WITH o AS (
    SELECT DISTINCT id, createdat, customerid, totalprice FROM food_order
), a AS (
    SELECT DISTINCT orderid, promocodeid FROM applied_promocode
), m AS (
    SELECT a.promocodeid, CAST(date_trunc('month', o.createdat) AS DATE) AS month,
           COUNT(*) AS orders, COUNT(DISTINCT o.customerid) AS customers,
           CAST(SUM(o.totalprice) AS DECIMAL(28, 2)) AS revenue
    FROM a JOIN o ON o.id = a.orderid
    GROUP BY 1, 2
)
SELECT m.promocodeid, p.code, m.month, CAST(m.orders AS BIGINT) AS orders,
       CAST(m.customers AS BIGINT) AS customers, m.revenue
FROM m LEFT JOIN promocode p ON p.id = m.promocodeid
