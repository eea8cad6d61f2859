-- Stored order totals against totals recomputed from basket lines and discount.
WITH o AS (SELECT DISTINCT id, totalprice, totaldiscount FROM food_order),
l AS (
    SELECT orderid, CAST(SUM(CAST(quantity AS DECIMAL(38, 2)) * positionprice) AS DECIMAL(38, 2)) AS lines_total
    FROM basket GROUP BY orderid
), e AS (
    SELECT o.id, o.totalprice, o.totaldiscount, l.lines_total,
           CAST(l.lines_total * (1 - CAST(o.totaldiscount AS DECIMAL(38, 4))) AS DECIMAL(38, 6)) AS expected_total
    FROM o LEFT JOIN l ON l.orderid = o.id
)
SELECT id, totalprice, totaldiscount, lines_total, expected_total,
       CAST(totalprice - expected_total AS DECIMAL(38, 6)) AS difference,
       totalprice = round(expected_total, 2) AS matches
FROM e
