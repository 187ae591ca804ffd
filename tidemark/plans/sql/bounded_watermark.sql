-- Per sensor 10 s event-time window counts with a 2 s watermark delay.
WITH m AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts FROM readings),
k AS (SELECT id, (ts - ((ts % 10) + 10) % 10) AS s, max_ts FROM m)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS row_count
FROM k WHERE max_ts < s + 12 GROUP BY id, s
