-- Every customer with each review, or one null-padded row.
WITH o AS (SELECT DISTINCT id, customerid FROM food_order), f AS (SELECT DISTINCT * FROM feedback),
r AS (SELECT o.customerid, f.* FROM o JOIN f ON o.id = f.orderid)
SELECT b.firstname, b.lastname, r.orderid, r.orderrating, r.courierrating, r.text
FROM buyer b LEFT JOIN r ON r.customerid = b.id
