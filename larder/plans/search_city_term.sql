-- Localities whose name has the word 'край'.
SELECT id, name FROM city
WHERE list_contains(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+'), 'край')
