-- Ordered meals whose name has a stem in common with the review of the order.
WITH stems AS (
    SELECT lower(nfc_normalize(form)) AS word, stem FROM word_form
), reviews AS (
    SELECT DISTINCT * FROM feedback WHERE text IS NOT NULL
), said AS (
    SELECT DISTINCT orderid, CASE WHEN s.word IS NULL THEN w.word ELSE s.stem END AS stem
    FROM (SELECT orderid, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{N}]+')) AS word FROM reviews) w
    LEFT JOIN stems s ON s.word = w.word
), named AS (
    SELECT DISTINCT id AS mealid, CASE WHEN s.word IS NULL THEN w.word ELSE s.stem END AS stem
    FROM (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\p{L}\p{N}]+')) AS word FROM meal) w
    LEFT JOIN stems s ON s.word = w.word
), common AS (
    SELECT b.orderid, b.mealid, list_sort(list(stem)) AS stems
    FROM (SELECT DISTINCT orderid, mealid FROM basket) b JOIN said USING (orderid) JOIN named USING (mealid, stem) GROUP BY ALL
)
SELECT orderid, mealid, stems, orderrating, text FROM common JOIN reviews USING (orderid)
