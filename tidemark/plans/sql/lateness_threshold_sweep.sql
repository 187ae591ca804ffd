-- Readings a watermark of each delay would drop from 10 s windows.
WITH m AS (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts FROM readings),
t AS (SELECT max_ts - ((ts - ((ts % 10) + 10) % 10) + 10) AS tol FROM m),
d AS (SELECT * FROM (VALUES (0), (1), (2), (3), (5), (10), (30), (60), (300), (3600)) v(delay_s)),
n AS (SELECT count(*) AS total FROM readings)
SELECT CAST(d.delay_s AS INTEGER) AS delay_s, count(t.tol) AS late_rows, CAST(count(t.tol) AS DOUBLE) / any_value(n.total) AS late_share
FROM d CROSS JOIN n LEFT JOIN t ON t.tol >= d.delay_s GROUP BY d.delay_s
