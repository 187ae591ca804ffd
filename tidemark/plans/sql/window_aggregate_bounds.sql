-- Per sensor and 20 s arrival window: level sum and count.
SELECT id, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000)) AS window_start, make_timestamptz((epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000) + 20000000) AS window_end,
  sum(CAST(vc AS BIGINT)) AS sum_vc, count(*) AS row_count
FROM readings WHERE vc IS NOT NULL GROUP BY id, (epoch_us(pt) - ((epoch_us(pt) % 20000000) + 20000000) % 20000000)
