-- Per sensor and hour, readings with rain reported from 2 s before to 1 s after.
WITH flagged AS (
  SELECT r.id, r.ts, r.vc, EXISTS (
    SELECT 1 FROM rainfall f WHERE f.id = r.id AND f.mm IS NOT NULL AND f.ts BETWEEN r.ts - 2 AND r.ts + 1
  ) AS rainy FROM readings r
)
SELECT id, to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS window_start, count(*) AS readings,
  count(*) FILTER (WHERE rainy) AS rainy_readings, avg(vc) FILTER (WHERE rainy) AS avg_vc_rainy
FROM flagged GROUP BY id, ts - ((ts % 3600) + 3600) % 3600
