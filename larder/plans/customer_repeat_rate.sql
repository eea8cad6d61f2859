-- Customers per year of first order, and how many ordered again within a year of it.
WITH o AS (
    SELECT DISTINCT id, customerid, createdat FROM food_order
    WHERE customerid IS NOT NULL AND createdat IS NOT NULL
), f AS (
    SELECT customerid, MIN(createdat) AS first_at FROM o GROUP BY customerid
), r AS (
    SELECT DISTINCT f.customerid FROM f JOIN o ON o.customerid = f.customerid
    WHERE o.createdat > f.first_at AND o.createdat <= f.first_at + INTERVAL 1 YEAR
)
SELECT CAST(year(f.first_at) AS INTEGER) AS cohort_year, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(r.customerid) AS BIGINT) AS returned,
       CAST(COUNT(r.customerid) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM f LEFT JOIN r ON r.customerid = f.customerid
GROUP BY 1 ORDER BY 1
