-- Running highest level per sensor with the time of its first reading.
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts, max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc FROM (SELECT * FROM readings WHERE vc IS NOT NULL)
