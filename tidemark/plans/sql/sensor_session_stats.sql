-- Per sensor, event-time bursts separated by 10 s of silence, with level statistics.
WITH o AS (SELECT id, ts, vc, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS p FROM readings),
g AS (SELECT *, sum(CASE WHEN p IS NULL OR ts > p + 10 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 10) AS session_end, count(*) AS row_count,
  min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM g GROUP BY id, sid
