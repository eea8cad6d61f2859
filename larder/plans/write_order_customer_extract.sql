-- One row per order id with customer, creation time and total.
SELECT DISTINCT customerid, createdat, id, totalprice FROM food_order
