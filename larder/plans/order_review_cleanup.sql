-- Order rows with customer names, without orders whose courier was rated below 5.
SELECT o.*, b.firstname || ' ' || b.lastname AS customer
FROM food_order o LEFT JOIN buyer b ON b.id = o.customerid
WHERE NOT EXISTS (SELECT 1 FROM feedback f WHERE f.orderid = o.id AND f.courierrating < 5)
