-- Promotion rows converted to their declared types; rows that do not convert are left out.
WITH p AS (
    SELECT *,
           regexp_replace(discount, '^\s+|\s+\z', '', 'g') AS d,
           CASE WHEN regexp_full_match(validfrom, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validfrom, '%Y-%m-%d %H:%M') END AS vf,
           CASE WHEN regexp_full_match(validuntil, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validuntil, '%Y-%m-%d %H:%M') END AS vu
    FROM promocode
), v AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(d AS DECIMAL(38, 18)) END AS dv
    FROM p
)
SELECT id, code, CAST(dv AS DECIMAL(5, 4)) AS discount, isactive, rules,
       vf AS validfrom, vu AS validuntil, description
FROM v
WHERE dv IS NOT NULL AND dv >= 0 AND dv <= 1
  AND (validfrom IS NULL OR vf IS NOT NULL)
  AND (validuntil IS NULL OR vu IS NOT NULL)
