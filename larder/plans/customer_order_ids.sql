-- Distinct order ids of customers 1, 2 and 3.
SELECT DISTINCT customerid, id FROM food_order WHERE customerid IN (1, 2, 3)
