-- Distinct (word, meal id) pairs of meal names.
SELECT DISTINCT unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+')) AS lexeme, id
FROM meal WHERE name IS NOT NULL
