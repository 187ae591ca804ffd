-- Per sensor and 20 s arrival window: bounds, count and readings.
SELECT id, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000)) AS window_start, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000) + 20000000) AS window_end,
  count(*) AS row_count, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS contents
FROM readings GROUP BY id, (epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000)
