-- Running level sum per sensor with the reading's own time.
SELECT seq, id, ts, sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc FROM (SELECT * FROM readings WHERE vc IS NOT NULL)
