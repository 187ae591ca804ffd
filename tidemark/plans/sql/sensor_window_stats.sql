-- Hourly level statistics per sensor by event time.
SELECT id, to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS window_start, to_timestamp(ts - ((ts % 3600) + 3600) % 3600 + 3600) AS window_end,
  count(*) AS row_count, count(vc) AS level_count, min(vc) AS min_vc, max(vc) AS max_vc, sum(CAST(vc AS BIGINT)) AS sum_vc, avg(vc) AS avg_vc
FROM readings GROUP BY id, ts - ((ts % 3600) + 3600) % 3600
