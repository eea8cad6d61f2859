-- The courier table, unchanged, after a text export and import.
SELECT id, firstname, lastname, phone, ratingavg, cityid FROM courier
