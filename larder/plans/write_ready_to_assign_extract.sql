-- Queued orders being prepared without a courier.
SELECT orderid, estimatedtime FROM order_queue WHERE orderstatus = 1 AND courierid IS NULL
