-- Running mean level per sensor.
SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg FROM (SELECT * FROM readings WHERE vc IS NOT NULL)
