-- Orders joined with their feedback, each counted once.
WITH o AS (SELECT DISTINCT * FROM food_order), f AS (SELECT DISTINCT * FROM feedback)
SELECT o.id, o.createdat, o.iscompleted, o.iscancelled, o.customerid, o.addressid,
       o.desiredtime, o.comment, o.totalprice, o.totaldiscount,
       f.orderid, f.orderrating, f.courierrating, f.text
FROM o JOIN f ON o.id = f.orderid
