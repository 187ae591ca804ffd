-- Jump alerts per sensor and UTC day.
WITH p AS (SELECT id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM (SELECT * FROM readings WHERE vc IS NOT NULL))
SELECT id, CAST(to_timestamp(ts - ((ts % 86400) + 86400) % 86400) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts
FROM p WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10 GROUP BY ALL
