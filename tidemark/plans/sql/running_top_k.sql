-- The sensor's three highest levels so far.
SELECT seq, id, list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC'), 1, 3) AS top FROM (SELECT * FROM readings WHERE vc IS NOT NULL)
