-- Ids of the localities named exactly 'г Миловеринск'.
SELECT id FROM city WHERE name = 'г Миловеринск'
