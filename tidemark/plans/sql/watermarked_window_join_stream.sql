-- Level and rain readings of a sensor in the same 5 s event-time window.
SELECT to_timestamp(r.ts - ((r.ts % 5) + 5) % 5) AS window_start, r.id, r.seq AS reading_seq, f.seq AS rain_seq,
  r.ts AS reading_ts, f.ts AS rain_ts, r.vc, f.mm
FROM readings r JOIN rainfall f ON r.id = f.id
  AND r.ts - ((r.ts % 5) + 5) % 5 = f.ts - ((f.ts % 5) + 5) % 5
