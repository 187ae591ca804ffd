-- Readings per sensor and level.
SELECT id, vc, count(*) AS count FROM readings WHERE vc IS NOT NULL GROUP BY id, vc
