-- The most orders on the road at one moment: at each beginning of a day's part of a trip, the trips that include it.
WITH changes AS (
    SELECT orderid, status, changedat, LAG(status) OVER (PARTITION BY orderid ORDER BY changedat, status) AS before
    FROM (SELECT DISTINCT * FROM order_status_log)
), begins AS (
    SELECT orderid, status, changedat AS began,
           LEAD(changedat) OVER (PARTITION BY orderid ORDER BY changedat, status) AS ended
    FROM changes WHERE before IS NULL OR before <> status
), trips AS (
    SELECT cityid, began, ended FROM begins
    JOIN (SELECT DISTINCT id, addressid FROM food_order) o ON o.id = orderid JOIN address a ON a.id = o.addressid
    WHERE status = 2 AND began < ended
), parts AS (
    SELECT cityid, CAST(day AS DATE) AS day, greatest(began, day) AS began, least(ended, day + INTERVAL 1 DAY) AS ended
    FROM (SELECT *, unnest(generate_series(date_trunc('day', began), ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
          FROM trips)
), moments AS (
    SELECT p.cityid, p.day, p.began AS moment, COUNT(*) AS orders
    FROM (SELECT DISTINCT cityid, day, began FROM parts) p
    JOIN parts q ON q.cityid = p.cityid AND q.day = p.day AND q.began <= p.began AND p.began < q.ended
    GROUP BY ALL
)
SELECT cityid, day, MAX(orders) AS peak, arg_min(moment, row(-orders, moment)) AS peak_at FROM moments GROUP BY cityid, day
