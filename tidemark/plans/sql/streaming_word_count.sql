-- At each word occurrence, the count of that word so far in file and line order.
WITH l AS (SELECT file, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines),
t AS (SELECT file, line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS word FROM l, range(1, len(toks) + 1) r(pos))
SELECT file, line_no, pos, word, row_number() OVER (PARTITION BY word ORDER BY file, line_no, pos) AS count FROM t
