-- Each customer's phone number, the smallest customer id with that number, and the customer's own orders.
WITH digits AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM buyer
), numbered AS (
    SELECT id, CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE NULLIF(d, '') END AS number FROM digits
)
SELECT id, number, CASE WHEN number IS NULL THEN id ELSE MIN(id) OVER (PARTITION BY number) END AS keptid,
       (SELECT COUNT(DISTINCT o.id) FROM food_order o WHERE o.customerid = numbered.id) AS orders
FROM numbered
