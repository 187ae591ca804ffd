-- At every second reading of a sensor, its last five readings.
WITH n AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
  list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vcs FROM (SELECT * FROM readings WHERE vc IS NOT NULL))
SELECT id, CAST(n // 2 AS BIGINT) AS window_no, CAST(len(vcs) AS INTEGER) AS row_count, vcs FROM n WHERE n % 2 = 0
