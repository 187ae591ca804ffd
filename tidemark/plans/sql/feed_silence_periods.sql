-- Gaps of at least 5 s between consecutive arrivals of a feed.
WITH g AS (SELECT feed, epoch_us(pt) AS t, lag(epoch_us(pt)) OVER (PARTITION BY feed ORDER BY pt) AS p FROM readings)
SELECT feed, make_timestamptz(p) AS silence_start, make_timestamptz(t) AS silence_end, (t - p) / 1000000.0 AS seconds
FROM g WHERE p IS NOT NULL AND t - p >= 5000000
