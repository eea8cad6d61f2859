-- Ended stays in a status: their number, mean and median length in minutes per month of their beginning.
WITH changes AS (
    SELECT orderid, status, changedat, LAG(status) OVER (PARTITION BY orderid ORDER BY changedat, status) AS before
    FROM (SELECT DISTINCT * FROM order_status_log)
), begins AS (
    SELECT orderid, status, changedat AS began,
           LEAD(changedat) OVER (PARTITION BY orderid ORDER BY changedat, status) AS ended
    FROM changes WHERE before IS NULL OR before <> status
), lengths AS (
    SELECT status, CAST(date_trunc('month', began) AS DATE) AS month, date_diff('microsecond', began, ended) AS micros
    FROM begins WHERE ended IS NOT NULL
)
SELECT status, month,
       CASE status WHEN 0 THEN 'awaiting confirmation' WHEN 1 THEN 'preparing' WHEN 2 THEN 'delivering'
                   WHEN 3 THEN 'completed' WHEN 4 THEN 'cancelled' END AS label,
       COUNT(*) AS stays, AVG(micros) / 60e6 AS mean_minutes, quantile_cont(micros, 0.5) / 60e6 AS median_minutes
FROM lengths GROUP BY status, month
