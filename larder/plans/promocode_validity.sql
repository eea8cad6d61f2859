-- Whether each applied promotion was active and within its window at order time.
WITH p AS (SELECT DISTINCT orderid, promocodeid FROM applied_promocode),
o AS (SELECT DISTINCT id, createdat FROM food_order),
c AS (
    SELECT id, isactive, validfrom, validuntil,
           CASE WHEN regexp_full_match(validfrom, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validfrom, '%Y-%m-%d %H:%M') END AS vf,
           CASE WHEN regexp_full_match(validuntil, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validuntil, '%Y-%m-%d %H:%M') END AS vu
    FROM promocode
)
SELECT p.orderid, p.promocodeid, o.createdat, c.isactive,
       c.isactive
       AND (CASE WHEN c.validfrom IS NULL THEN TRUE WHEN c.vf IS NOT NULL THEN c.vf <= o.createdat END)
       AND (CASE WHEN c.validuntil IS NULL THEN TRUE WHEN c.vu IS NOT NULL THEN o.createdat < c.vu END) AS valid
FROM p JOIN o ON o.id = p.orderid JOIN c ON c.id = p.promocodeid
