-- Courier rows as comma-delimited copy-format lines.
WITH c AS (
    SELECT *,
           CAST(ratingavg AS VARCHAR) AS r
    FROM courier
), esc AS (
    SELECT *,
           replace(replace(replace(replace(replace(firstname, '\', '\\'), ',', '\,'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS fn,
           replace(replace(replace(replace(replace(lastname, '\', '\\'), ',', '\,'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS ln,
           replace(replace(replace(replace(replace(phone, '\', '\\'), ',', '\,'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS ph
    FROM c
)
SELECT COALESCE(CAST(id AS VARCHAR), '\N') || ',' || COALESCE(fn, '\N') || ',' || COALESCE(ln, '\N') || ','
       || COALESCE(ph, '\N') || ',' || COALESCE(regexp_replace(r, '\.0$', ''), '\N') || ','
       || COALESCE(CAST(cityid AS VARCHAR), '\N') AS line
FROM esc
