-- Level and rain readings as one stream of keyed values.
SELECT 'level' AS source, seq, id, ts, vc AS value FROM readings
UNION ALL
SELECT 'rain', seq, id, ts, mm FROM rainfall
