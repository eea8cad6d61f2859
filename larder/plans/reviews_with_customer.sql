-- Reviews of existing orders with the ordering customer's name.
WITH o AS (SELECT DISTINCT id, customerid FROM food_order), f AS (SELECT DISTINCT * FROM feedback)
SELECT b.firstname, b.lastname, f.orderid, f.orderrating, f.courierrating, f.text
FROM o JOIN f ON o.id = f.orderid
LEFT JOIN buyer b ON b.id = o.customerid
