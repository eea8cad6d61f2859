-- Customers whose phone belongs to a courier.
SELECT id, firstname, lastname, phone, addressid, cityid
FROM buyer b
WHERE EXISTS (SELECT 1 FROM courier c WHERE c.phone = b.phone)
