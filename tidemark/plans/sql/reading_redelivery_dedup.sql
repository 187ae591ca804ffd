-- First arrival of each group of redelivered copies.
SELECT seq, id, ts, vc, pt, feed FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc, feed ORDER BY seq) AS n FROM readings
) WHERE n = 1
