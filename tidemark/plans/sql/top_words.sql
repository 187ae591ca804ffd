-- The 100 most frequent words of the notes.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, word, count FROM r WHERE rk <= 100
