-- Couriers' names and phones.
SELECT firstname, lastname, phone FROM courier
