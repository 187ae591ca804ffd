-- Per sensor and event-time hour, its two most frequent levels.
WITH c AS (SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS s, vc, count(*) AS cnt FROM readings WHERE vc IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id, s ORDER BY cnt DESC, vc) AS rk FROM c)
SELECT id, to_timestamp(s) AS window_start, CAST(rk AS INTEGER) AS rank, vc, cnt AS count FROM r WHERE rk <= 2
