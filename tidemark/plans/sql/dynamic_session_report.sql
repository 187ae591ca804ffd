-- Per sensor, arrival-time sessions where each reading's gap is its ts in milliseconds.
WITH o AS (SELECT seq, id, ts, vc, epoch_us(pt) AS s, epoch_us(pt) + ts * 1000 AS e FROM readings WHERE ts > 0),
p AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM o),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT id, make_timestamptz(min(s)) AS session_start, make_timestamptz(max(e)) AS session_end, count(*) AS row_count,
  list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS contents
FROM g GROUP BY id, sid
