-- Each sensor's readings in full blocks of five.
WITH n AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM (SELECT * FROM readings WHERE vc IS NOT NULL))
SELECT id, CAST((n - 1) // 5 + 1 AS BIGINT) AS window_no, list(vc ORDER BY n) AS vcs FROM n GROUP BY id, (n - 1) // 5 HAVING count(*) = 5
