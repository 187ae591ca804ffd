WITH levels AS (
  SELECT id, ts, max(vc) AS vc FROM readings WHERE vc <> 32767 GROUP BY ALL
), grid AS (
  SELECT id, h FROM (SELECT DISTINCT id FROM levels), (SELECT 1772409600 + 3600 * range AS h FROM range(337))
)
SELECT g.id, to_timestamp(g.h) AS hour, l.vc, g.h - l.ts AS age_s FROM grid g ASOF JOIN levels l ON g.id = l.id AND g.h >= l.ts
