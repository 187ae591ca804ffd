-- Readings per feed and lateness class.
WITH m AS (SELECT feed, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts FROM readings),
k AS (SELECT feed, max_ts, (ts - ((ts % 10) + 10) % 10) AS s FROM m)
SELECT feed, CASE WHEN max_ts < s + 12 THEN 'on_time' WHEN max_ts < s + 15 THEN 'refire' ELSE 'late' END AS class, count(*) AS row_count FROM k GROUP BY ALL
