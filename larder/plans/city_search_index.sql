-- Distinct (word, city id) pairs of city names.
SELECT DISTINCT unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+')) AS lexeme, id
FROM city WHERE name IS NOT NULL
