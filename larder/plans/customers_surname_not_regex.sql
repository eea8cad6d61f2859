-- Customers with a surname that does not end in -ов or -ова after another character.
SELECT id, firstname, lastname, phone, addressid, cityid
FROM buyer
WHERE lastname IS NOT NULL AND NOT regexp_matches(lastname, '(?s).+ова?\z')
