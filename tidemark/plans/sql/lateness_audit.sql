-- Each reading's lag behind the newest event time seen and its lateness class (10 s windows, 2 s delay, 3 s lateness).
WITH m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts FROM readings),
k AS (SELECT seq, id, ts, max_ts, (ts - ((ts % 10) + 10) % 10) AS s FROM m)
SELECT seq, id, ts, max_ts, max_ts - ts AS lag, CASE WHEN max_ts < s + 12 THEN 'on_time' WHEN max_ts < s + 15 THEN 'refire' ELSE 'late' END AS class FROM k
