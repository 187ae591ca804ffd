-- Per feed and arrival hour: delivery delay of readings and how many took over a minute.
WITH d AS (
  SELECT feed, epoch_us(pt) AS t, ts >= 31536000 AS valid,
    CASE WHEN ts >= 31536000 THEN epoch_us(pt) / 1000000.0 - ts END AS delay
  FROM readings
)
SELECT feed, make_timestamptz(t - ((t % 3600000000) + 3600000000) % 3600000000) AS hour_start,
  count(*) AS readings, count(*) FILTER (WHERE NOT valid) AS reset_clock,
  avg(delay) AS avg_delay_s, max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 60) AS delayed
FROM d GROUP BY feed, t - ((t % 3600000000) + 3600000000) % 3600000000
