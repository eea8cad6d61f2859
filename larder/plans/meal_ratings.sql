-- Mean order rating per meal, one vote per rated order containing it.
WITH f AS (SELECT DISTINCT orderid, orderrating FROM feedback),
v AS (SELECT DISTINCT orderid, mealid FROM basket)
SELECT m.id AS mealid, m.name, AVG(f.orderrating) AS rating, COUNT(*) AS votes
FROM v JOIN f ON f.orderid = v.orderid JOIN meal m ON m.id = v.mealid
GROUP BY m.id, m.name
