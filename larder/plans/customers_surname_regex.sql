-- Customers whose surname ends in -ов or -ова after at least one other character.
SELECT id, firstname, lastname, phone, addressid, cityid
FROM buyer
WHERE regexp_matches(lastname, '(?s).+ова?\z')
