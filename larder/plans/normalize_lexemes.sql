-- The stems of the words of city and meal names; a word stands for itself if the dictionary lacks it.
WITH names AS (
    SELECT 'city' AS "table", id, name FROM city UNION ALL SELECT 'meal', id, name FROM meal
), stems AS (
    SELECT lower(nfc_normalize(form)) AS word, stem FROM word_form
), spoken AS (
    SELECT "table", id, unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\p{L}\p{N}]+')) AS word FROM names
), found AS (
    SELECT "table", id, CASE WHEN s.word IS NULL THEN p.word ELSE s.stem END AS stem FROM spoken p LEFT JOIN stems s ON s.word = p.word
)
SELECT "table", id, CASE WHEN name IS NOT NULL THEN list_sort(COALESCE(
           (SELECT list(DISTINCT stem) FILTER (WHERE stem IS NOT NULL) FROM found f WHERE f."table" = n."table" AND f.id = n.id), [])) END AS lexemes
FROM names n
