-- Raw promotion rows that do not convert to their declared types, with the first failing column.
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
), f AS (
    SELECT *,
           CASE WHEN NOT (dv IS NOT NULL AND dv >= 0 AND dv <= 1) THEN 'discount'
                WHEN NOT (validfrom IS NULL OR vf IS NOT NULL) THEN 'validfrom'
                WHEN NOT (validuntil IS NULL OR vu IS NOT NULL) THEN 'validuntil' END AS failing_column
    FROM v
)
SELECT id, code, discount, isactive, rules, validfrom, validuntil, description, failing_column
FROM f
WHERE failing_column IS NOT NULL
