-- Deleted order rows with the feedback that caused the deletion.
WITH f AS (SELECT DISTINCT * FROM feedback WHERE courierrating < 5)
SELECT o.id, o.createdat, o.iscompleted, o.iscancelled, o.customerid, o.addressid,
       o.desiredtime, o.comment, o.totalprice, o.totaldiscount,
       f.orderid, f.orderrating, f.courierrating, f.text
FROM food_order o JOIN f ON f.orderid = o.id
