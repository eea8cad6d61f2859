-- Every order row with its customer's full name.
SELECT o.*, b.firstname || ' ' || b.lastname AS customer
FROM food_order o LEFT JOIN buyer b ON b.id = o.customerid
