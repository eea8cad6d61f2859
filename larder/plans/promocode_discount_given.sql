-- Discounts per promotion and month of the order.
SELECT e.promocodeid, CAST(date_trunc('month', o.createdat) AS DATE) AS month, ANY_VALUE(p.code) AS code,
       COUNT(DISTINCT e.orderid) AS orders, CAST(SUM(e.amount) AS DECIMAL(28, 2)) AS discount
FROM (SELECT DISTINCT * FROM discount_entry) e
JOIN (SELECT DISTINCT id, createdat FROM food_order) o ON o.id = e.orderid
LEFT JOIN promocode p ON p.id = e.promocodeid
GROUP BY 1, 2
