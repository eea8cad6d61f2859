-- Every order's latest status change by the time of the change.
SELECT orderid, arg_max(status, row(changedat, status)) AS status, MAX(changedat) AS changedat
FROM order_status_log GROUP BY orderid
