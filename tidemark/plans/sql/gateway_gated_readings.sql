WITH messages AS (
  SELECT CAST(substr(v, 3, 2) AS INT) AS gateway, "timestamp" AS status_at, arg_max(lower(substr(v, 6)), ("partition", "offset")) AS status
  FROM (SELECT *, CASE WHEN regexp_full_match(CAST(value AS VARCHAR), 'gw[0-9]{2} [A-Za-z]+') THEN CAST(value AS VARCHAR) END AS v
        FROM topic_records WHERE topic = 'gateway-status') WHERE v IS NOT NULL GROUP BY ALL
)
SELECT seq, id, ts, vc, pt, feed, status_at
FROM readings r ASOF JOIN messages m ON r.feed = m.gateway AND r.pt >= m.status_at
WHERE status = 'up'
