-- The earliest reading holding the highest level so far.
WITH m AS (SELECT seq, id, max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx FROM (SELECT * FROM readings WHERE vc IS NOT NULL) r),
first_at AS (SELECT id, vc, min(seq) AS best_seq FROM (SELECT * FROM readings WHERE vc IS NOT NULL) r GROUP BY id, vc)
SELECT m.seq, m.id, b.seq AS best_seq, b.ts, b.vc
FROM m JOIN first_at f ON f.id = m.id AND f.vc = m.mx JOIN readings b ON b.seq = f.best_seq
