-- Jump alerts whose previous level is younger than 10 s of arrival time.
WITH p AS (SELECT seq, id, vc, pt, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc, lag(pt) OVER (PARTITION BY id ORDER BY seq) AS prev_pt FROM (SELECT * FROM readings WHERE vc IS NOT NULL))
SELECT seq, id, vc, prev_vc FROM p
WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10 AND epoch_us(pt) - epoch_us(prev_pt) < 10000000
