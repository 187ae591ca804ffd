-- Per sensor 10 s windows over twelve feeds; a feed silent for 5 s of arrival time stops holding back the watermark.
WITH s AS (
  SELECT seq, id, ts, pt, feed,
  max(CASE WHEN feed = 0 THEN ts END) OVER w AS m0, max(CASE WHEN feed = 0 THEN epoch_us(pt) END) OVER w AS p0,
  max(CASE WHEN feed = 1 THEN ts END) OVER w AS m1, max(CASE WHEN feed = 1 THEN epoch_us(pt) END) OVER w AS p1,
  max(CASE WHEN feed = 2 THEN ts END) OVER w AS m2, max(CASE WHEN feed = 2 THEN epoch_us(pt) END) OVER w AS p2,
  max(CASE WHEN feed = 3 THEN ts END) OVER w AS m3, max(CASE WHEN feed = 3 THEN epoch_us(pt) END) OVER w AS p3,
  max(CASE WHEN feed = 4 THEN ts END) OVER w AS m4, max(CASE WHEN feed = 4 THEN epoch_us(pt) END) OVER w AS p4,
  max(CASE WHEN feed = 5 THEN ts END) OVER w AS m5, max(CASE WHEN feed = 5 THEN epoch_us(pt) END) OVER w AS p5,
  max(CASE WHEN feed = 6 THEN ts END) OVER w AS m6, max(CASE WHEN feed = 6 THEN epoch_us(pt) END) OVER w AS p6,
  max(CASE WHEN feed = 7 THEN ts END) OVER w AS m7, max(CASE WHEN feed = 7 THEN epoch_us(pt) END) OVER w AS p7,
  max(CASE WHEN feed = 8 THEN ts END) OVER w AS m8, max(CASE WHEN feed = 8 THEN epoch_us(pt) END) OVER w AS p8,
  max(CASE WHEN feed = 9 THEN ts END) OVER w AS m9, max(CASE WHEN feed = 9 THEN epoch_us(pt) END) OVER w AS p9,
  max(CASE WHEN feed = 10 THEN ts END) OVER w AS m10, max(CASE WHEN feed = 10 THEN epoch_us(pt) END) OVER w AS p10,
  max(CASE WHEN feed = 11 THEN ts END) OVER w AS m11, max(CASE WHEN feed = 11 THEN epoch_us(pt) END) OVER w AS p11
  FROM readings WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
v AS (SELECT seq, id, ts, least(CASE WHEN p0 > epoch_us(pt) - 5000000 OR feed = 0 THEN m0 END, CASE WHEN p1 > epoch_us(pt) - 5000000 OR feed = 1 THEN m1 END, CASE WHEN p2 > epoch_us(pt) - 5000000 OR feed = 2 THEN m2 END, CASE WHEN p3 > epoch_us(pt) - 5000000 OR feed = 3 THEN m3 END, CASE WHEN p4 > epoch_us(pt) - 5000000 OR feed = 4 THEN m4 END, CASE WHEN p5 > epoch_us(pt) - 5000000 OR feed = 5 THEN m5 END, CASE WHEN p6 > epoch_us(pt) - 5000000 OR feed = 6 THEN m6 END, CASE WHEN p7 > epoch_us(pt) - 5000000 OR feed = 7 THEN m7 END, CASE WHEN p8 > epoch_us(pt) - 5000000 OR feed = 8 THEN m8 END, CASE WHEN p9 > epoch_us(pt) - 5000000 OR feed = 9 THEN m9 END, CASE WHEN p10 > epoch_us(pt) - 5000000 OR feed = 10 THEN m10 END, CASE WHEN p11 > epoch_us(pt) - 5000000 OR feed = 11 THEN m11 END) AS v FROM s),
wm AS (SELECT id, ts, max(v) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm FROM v),
k AS (SELECT id, (ts - ((ts % 10) + 10) % 10) AS s, wm FROM wm)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS row_count
FROM k WHERE wm < s + 10 GROUP BY id, s
