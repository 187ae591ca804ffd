-- Per sensor, readings per 10 s arrival window starting every 2 s.
WITH s AS (SELECT id, (epoch_us(pt) - ((epoch_us(pt) % 2000000) + 2000000) % 2000000) - k * 2000000 AS s FROM readings, (VALUES (0), (1), (2), (3), (4)) v(k))
SELECT id, make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end, count(*) AS row_count
FROM s GROUP BY id, s
