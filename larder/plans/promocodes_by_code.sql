-- Promotions with code WINTER10 or FIT15, raw columns as stored.
SELECT id, code, discount, isactive, rules, validfrom, validuntil, description
FROM promocode
WHERE code IN ('WINTER10', 'FIT15')
