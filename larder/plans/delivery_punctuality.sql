-- Delay of each delivered order against its estimate, per delivery city and month of delivery.
WITH delivered AS (
    SELECT orderid, MIN(changedat) AS moment FROM order_status_log WHERE status = 3 GROUP BY orderid
), delays AS (
    SELECT cityid, CAST(date_trunc('month', moment) AS DATE) AS month, date_diff('microsecond', estimatedtime, moment) AS delay
    FROM delivered JOIN order_queue USING (orderid)
    JOIN (SELECT DISTINCT id, addressid FROM food_order) o ON o.id = orderid JOIN address a ON a.id = o.addressid
)
SELECT cityid, month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE delay > 0) AS late, AVG(delay) / 60e6 AS mean_delay,
       list_sort(list(delay))[CAST(ceil(COUNT(*) * 9 / 10.0) AS BIGINT)] / 60e6 AS delay_p90
FROM delays GROUP BY cityid, month
