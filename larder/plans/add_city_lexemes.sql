-- Cities with the distinct, sorted words of their names.
SELECT id, name,
       list_sort(list_distinct(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+'))) AS name_lexeme
FROM city
