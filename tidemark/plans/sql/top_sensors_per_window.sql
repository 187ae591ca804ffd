-- Per event-time hour, the three sensors with the most readings.
WITH c AS (SELECT ts - ((ts % 3600) + 3600) % 3600 AS s, id, count(*) AS cnt FROM readings GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, id) AS rk FROM c)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, CAST(rk AS INTEGER) AS rank, id, cnt AS row_count
FROM r WHERE rk <= 3
