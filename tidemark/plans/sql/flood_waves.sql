WITH levels AS (
  SELECT id, ts, max(vc) AS vc FROM readings WHERE vc <> 32767 GROUP BY ALL
), steps AS (
  SELECT *, sign(vc - lag(vc) OVER w) AS step, lag(ts) OVER w AS from_ts, lag(vc) OVER w AS from_vc FROM levels WINDOW w AS (PARTITION BY id ORDER BY ts)
), marked AS (
  SELECT *, CASE WHEN step = lag(step) OVER (PARTITION BY id ORDER BY ts) THEN 0 ELSE 1 END AS opens FROM steps WHERE step IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS no FROM marked
), runs AS (
  SELECT id, no, min(step) AS step, arg_min(from_ts, ts) AS from_ts, arg_min(from_vc, ts) AS from_vc, max(ts) AS end_ts, arg_max(vc, ts) AS end_vc
  FROM numbered GROUP BY id, no
)
SELECT r.id, r.from_ts AS start_ts, r.from_vc AS start_vc, r.end_ts AS peak_ts, r.end_vc AS peak_vc, h.end_ts AS peak_end_ts, f.end_ts, f.end_vc
FROM runs r JOIN runs h ON h.id = r.id AND h.no = r.no + 1 AND h.step = 0 JOIN runs f ON f.id = r.id AND f.no = r.no + 2 AND f.step = -1
WHERE r.step = 1
