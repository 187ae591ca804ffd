WITH wet AS (
  SELECT DISTINCT id, ts, mm FROM rainfall WHERE mm > 0 AND mm <> 999
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= 10 THEN 0 ELSE 1 END AS opens FROM wet WINDOW w AS (PARTITION BY id ORDER BY ts, mm)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY ts, mm ROWS UNBOUNDED PRECEDING) AS no FROM marked
), storms AS (
  SELECT id, min(ts) AS s, max(ts) AS e, CAST(sum(mm) AS BIGINT) AS total_mm FROM numbered GROUP BY id, no
), levels AS (
  SELECT s.id, s.s, r.ts, r.vc FROM storms s JOIN readings r ON r.id = s.id AND r.ts BETWEEN s.s AND s.e + 600 AND r.vc <> 32767
), best AS (
  SELECT id, s, arg_min(vc, (ts, vc)) AS start_vc, max(vc) AS peak_vc, arg_min(ts, (-vc, ts)) - s AS peak_after_s FROM levels GROUP BY id, s
)
SELECT s.id, to_timestamp(s.s) AS storm_start, to_timestamp(s.e) AS storm_end, total_mm, start_vc, peak_vc, peak_after_s
FROM storms s LEFT JOIN best b ON b.id = s.id AND b.s = s.s
