-- Couriers with their rating rounded to whole stars, halves to even.
SELECT CAST(round_even(CAST(ratingavg AS DOUBLE), 0) AS INTEGER) AS stars, id, ratingavg FROM courier
