-- Order rows without feedback rating the courier below 5.
SELECT * FROM food_order o
WHERE NOT EXISTS (SELECT 1 FROM feedback f WHERE f.orderid = o.id AND f.courierrating < 5)
