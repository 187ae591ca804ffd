WITH kept AS (
  SELECT DISTINCT id, ts, vc, feed FROM readings WHERE vc IS NOT NULL AND vc <> 32767
), stood AS (
  SELECT sensor_id AS id, epoch_us(registered_at) AS since, min(lower(rtrim(site, ' '))) AS site
  FROM registrations GROUP BY ALL
), placed AS (
  SELECT k.*, s.site FROM kept k ASOF LEFT JOIN stood s ON k.id = s.id AND k.ts * 1000000 >= s.since
)
SELECT site, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS readings, count(DISTINCT id) AS sensors,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM placed GROUP BY 1, 2
