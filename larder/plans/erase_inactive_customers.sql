-- Rows and erased rows per table when customers without an order since 2023 are erased.
WITH gone AS (
    SELECT id FROM buyer WHERE id NOT IN (SELECT customerid FROM food_order WHERE createdat >= TIMESTAMP '2023-01-01')
), uses AS (
    SELECT addressid, id IN (FROM gone) AS of_gone FROM buyer UNION ALL SELECT addressid, customerid IN (FROM gone) FROM food_order
), unused AS (
    SELECT addressid FROM uses WHERE addressid IS NOT NULL GROUP BY addressid HAVING bool_and(of_gone)
)
SELECT 'buyer' AS "table", COUNT(*) AS "rows", COUNT(*) FILTER (WHERE id IN (FROM gone)) AS erased FROM buyer
UNION ALL SELECT 'food_order', COUNT(*), COUNT(*) FILTER (WHERE customerid IN (FROM gone)) FROM food_order
UNION ALL SELECT 'address', COUNT(*), COUNT(*) FILTER (WHERE id IN (FROM unused)) FROM address
UNION ALL SELECT 'feedback', COUNT(*), COUNT(*) FILTER (WHERE orderid IN (SELECT id FROM food_order WHERE customerid IN (FROM gone))) FROM feedback
