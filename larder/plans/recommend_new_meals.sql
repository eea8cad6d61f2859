-- Scores of meals for customers: orders that hold the meal and one of the customer's own, summed over those.
WITH bought AS (
    SELECT DISTINCT b.orderid, b.mealid, o.customerid
    FROM basket b JOIN (SELECT DISTINCT id, customerid FROM food_order) o ON o.id = b.orderid JOIN meal m ON m.id = b.mealid
), together AS (
    SELECT a.mealid AS meal, b.mealid AS other, COUNT(*) AS orders
    FROM bought a JOIN bought b ON b.orderid = a.orderid AND b.mealid <> a.mealid GROUP BY ALL
), own AS (
    SELECT DISTINCT customerid, mealid FROM bought
), scores AS (
    SELECT customerid, other AS mealid, SUM(orders) AS score FROM own JOIN together ON meal = mealid GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY score DESC, mealid) AS rank
    FROM scores s WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.customerid = s.customerid AND own.mealid = s.mealid)
)
SELECT customerid, CAST(rank AS INTEGER) AS rank, mealid, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 5
