-- Readings whose level differs from the previous level of the sensor by more than 10.
WITH p AS (SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM (SELECT * FROM readings WHERE vc IS NOT NULL))
SELECT seq, id, vc, prev_vc FROM p WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10
