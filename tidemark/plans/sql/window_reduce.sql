-- Per sensor and 10 s arrival window: level sum and the first arrival's time.
SELECT id, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000)) AS window_start, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000) + 10000000) AS window_end,
  arg_min(ts, seq) AS ts, sum(CAST(vc AS BIGINT)) AS vc
FROM readings WHERE vc IS NOT NULL GROUP BY id, (epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000)
