-- At each reading, the sensor's count per level so far.
SELECT r.seq, r.id, x.vc, count(*) AS count
FROM (SELECT * FROM readings WHERE vc IS NOT NULL) r JOIN (SELECT * FROM readings WHERE vc IS NOT NULL) x ON x.id = r.id AND x.seq <= r.seq
GROUP BY r.seq, r.id, x.vc
