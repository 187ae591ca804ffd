-- Per sensor and 10 s arrival window: the level sum as text.
SELECT id, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000)) AS window_start, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000) + 10000000) AS window_end,
  CAST(sum(CAST(vc AS BIGINT)) AS VARCHAR) AS result
FROM readings WHERE vc IS NOT NULL GROUP BY id, (epoch_us(pt) - ((epoch_us(pt) % 10000000) + 10000000) % 10000000)
