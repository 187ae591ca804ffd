-- Occurrences of every space-separated word of the notes.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
