-- Promotion bounds parsed from 'yyyy-MM-dd HH:mm' text, with parse flags.
WITH p AS (
    SELECT id, validfrom AS f, validuntil AS u,
           CASE WHEN regexp_full_match(validfrom, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validfrom, '%Y-%m-%d %H:%M') END AS vf,
           CASE WHEN regexp_full_match(validuntil, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(validuntil, '%Y-%m-%d %H:%M') END AS vu
    FROM promocode
)
SELECT id, vf AS validfrom, vu AS validuntil,
       (f IS NULL OR vf IS NOT NULL) AS validfrom_ok,
       (u IS NULL OR vu IS NOT NULL) AS validuntil_ok
FROM p
