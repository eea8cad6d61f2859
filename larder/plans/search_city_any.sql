-- Localities whose name has the word 'обл' or 'край'.
SELECT id, name FROM city
WHERE list_has_any(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+'), ['обл', 'край'])
