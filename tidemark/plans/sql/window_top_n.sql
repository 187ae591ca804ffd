-- Two most frequent levels per 10 s window sliding by 5 s, watermark delay 3 s.
WITH m AS (
  SELECT seq, ts, vc, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts
  FROM readings
),
w AS (
  SELECT vc, max_ts, (ts - (ts % 5 + 5) % 5) - k * 5 AS s
  FROM m, (VALUES (0), (1)) AS t(k)
  WHERE vc IS NOT NULL
),
c AS (
  SELECT s, vc, count(*) AS cnt FROM w WHERE max_ts < s + 13 GROUP BY s, vc
),
r AS (
  SELECT s, vc, cnt, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, vc ASC) AS rk FROM c
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(rk AS INTEGER) AS rank, vc, cnt AS count
FROM r WHERE rk <= 2
