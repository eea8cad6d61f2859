-- Courier ratings rounded to whole stars, halves to even.
SELECT id, ratingavg, CAST(round_even(CAST(ratingavg AS DOUBLE), 0) AS INTEGER) AS stars
FROM courier
