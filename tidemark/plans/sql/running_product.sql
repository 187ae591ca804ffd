-- Running product of levels per sensor.
SELECT seq, id, CASE WHEN sum(CASE WHEN vc = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 THEN 0.0
  ELSE product(CAST(vc AS DOUBLE)) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS product FROM (SELECT * FROM readings WHERE vc IS NOT NULL)
