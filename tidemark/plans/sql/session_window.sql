-- Per sensor, arrival-time sessions closed by 2 s of silence.
WITH o AS (SELECT id, epoch_us(pt) AS t, lag(epoch_us(pt)) OVER (PARTITION BY id ORDER BY pt, seq) AS p FROM readings),
g AS (SELECT id, t, sum(CASE WHEN p IS NULL OR t > p + 2000000 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT id, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + 2000000) AS session_end, count(*) AS row_count
FROM g GROUP BY id, sid
