-- Readings of two sensors as zero, one or two text values.
SELECT seq, CAST(0 AS INTEGER) AS pos, CAST(ts AS VARCHAR) AS value FROM readings WHERE id IN ('ws000000000', 'ws000000001')
UNION ALL
SELECT seq, CAST(1 AS INTEGER), CAST(vc AS VARCHAR) FROM readings WHERE id = 'ws000000001'
