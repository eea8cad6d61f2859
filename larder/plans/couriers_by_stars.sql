-- Couriers whose rating rounds (halves to even) to 5 stars.
SELECT id, firstname, lastname, phone, ratingavg, cityid
FROM courier
WHERE CAST(round_even(CAST(ratingavg AS DOUBLE), 0) AS INTEGER) = 5
