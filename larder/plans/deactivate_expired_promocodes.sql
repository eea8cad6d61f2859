-- Promotions whose end has come by July 2023 become inactive; all else stays as it is.
SELECT id, code, discount,
       CASE WHEN regexp_full_match(validuntil, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 AND try_strptime(validuntil, '%Y-%m-%d %H:%M') <= TIMESTAMP '2023-07-01' THEN FALSE ELSE isactive END AS isactive,
       rules, validfrom, validuntil, description
FROM promocode
