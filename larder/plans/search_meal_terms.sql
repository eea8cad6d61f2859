-- Menu items whose name has the word 'лососем' or 'тыквой'.
SELECT id, name FROM meal
WHERE list_has_any(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+'), ['лососем', 'тыквой'])
