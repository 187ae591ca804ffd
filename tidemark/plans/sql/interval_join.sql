-- Level and rain readings of a sensor from 2 s before to 1 s after.
SELECT r.id, r.seq AS reading_seq, f.seq AS rain_seq, r.ts AS reading_ts, f.ts AS rain_ts, r.vc, f.mm
FROM readings r JOIN rainfall f ON r.id = f.id AND f.ts BETWEEN r.ts - 2 AND r.ts + 1
