-- Couriers whose phone one of the customers used.
SELECT id, phone, firstname, ratingavg
FROM courier c
WHERE EXISTS (SELECT 1 FROM buyer b WHERE b.phone = c.phone)
