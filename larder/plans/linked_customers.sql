-- Groups of customers connected by equal phone numbers or default addresses, by following links from each customer.
WITH RECURSIVE digits AS (
    SELECT id, addressid, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM buyer
), numbered AS (
    SELECT id, addressid, CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE NULLIF(d, '') END AS number FROM digits
), links AS (
    SELECT a.id, b.id AS other FROM numbered a JOIN numbered b ON a.number = b.number
    UNION SELECT a.id, b.id FROM numbered a JOIN numbered b ON a.addressid = b.addressid
), reached(id, other) AS (
    SELECT id, id FROM buyer UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, MIN(other) AS groupid, COUNT(*) AS members FROM reached GROUP BY id
