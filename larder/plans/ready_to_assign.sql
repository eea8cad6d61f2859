-- Queued orders being prepared that have no courier.
SELECT orderid, estimatedtime, orderstatus, courierid
FROM order_queue
WHERE orderstatus = 1 AND courierid IS NULL
