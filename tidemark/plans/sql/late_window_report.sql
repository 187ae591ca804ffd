-- Window emissions with revisions: on-time count first, then one cumulative emission per refire row.
WITH m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts FROM readings),
k AS (SELECT seq, id, (ts - ((ts % 10) + 10) % 10) AS s, max_ts FROM m),
c AS (SELECT seq, id, s, CASE WHEN max_ts < s + 12 THEN 'on_time' WHEN max_ts < s + 15 THEN 'refire' ELSE 'late' END AS cls FROM k),
f AS (SELECT id, s, count(*) FILTER (WHERE cls = 'on_time') AS n0 FROM c WHERE cls <> 'late' GROUP BY id, s),
r AS (SELECT id, s, row_number() OVER (PARTITION BY id, s ORDER BY seq) AS k FROM c WHERE cls = 'refire')
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(0 AS INTEGER) AS revision, n0 AS row_count
FROM f WHERE n0 > 0
UNION ALL
SELECT r.id, to_timestamp(r.s), to_timestamp(r.s + 10), CAST(r.k - CASE WHEN f.n0 > 0 THEN 0 ELSE 1 END AS INTEGER), f.n0 + r.k
FROM r JOIN f USING (id, s)
