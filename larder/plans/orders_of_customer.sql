-- Orders of customer 1 created in January 2023.
SELECT DISTINCT customerid, createdat, id, totalprice
FROM food_order
WHERE customerid = 1 AND createdat >= TIMESTAMP '2023-01-01' AND createdat < TIMESTAMP '2023-02-01'
