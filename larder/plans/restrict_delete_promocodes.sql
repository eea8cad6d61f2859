-- Inactive promotions still referenced by applied promotions.
SELECT p.id, COUNT(*) AS "references"
FROM promocode p JOIN applied_promocode a ON a.promocodeid = p.id
WHERE NOT p.isactive
GROUP BY p.id
