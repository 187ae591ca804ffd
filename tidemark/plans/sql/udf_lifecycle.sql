-- Readings of the hot sensor.
SELECT seq, id, ts, vc, pt, feed FROM readings WHERE id = 'ws000000000'
