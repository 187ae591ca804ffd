-- Per sensor and UTC day: null, saturated, reset-clock and redelivered readings.
SELECT id, CAST(to_timestamp(ts - ((ts % 86400) + 86400) % 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS readings,
  count(*) FILTER (WHERE vc IS NULL) AS null_levels,
  count(*) FILTER (WHERE vc = 32767) AS saturated_levels,
  count(*) FILTER (WHERE ts < 31536000) AS reset_clock,
  count(*) - count(DISTINCT {'ts': ts, 'vc': vc, 'feed': feed}) AS redelivered
FROM readings GROUP BY ALL
