-- One timer firing per sensor at 5,000 ms after the epoch.
SELECT DISTINCT id, to_timestamp(5) AS timer_at FROM readings
