-- Every reading with its route: s1, s2 or main.
SELECT seq, id, ts, vc, pt, feed,
  CASE WHEN id = 'ws000000000' THEN 's1' WHEN id = 'ws000000001' THEN 's2' ELSE 'main' END AS route
FROM readings
