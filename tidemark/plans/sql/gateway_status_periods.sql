WITH messages AS (
  SELECT CAST(substr(v, 3, 2) AS INT) AS gateway, lower(substr(v, 6)) AS status, "timestamp" AS t, "partition" AS p, "offset" AS o
  FROM (SELECT *, CASE WHEN regexp_full_match(CAST(value AS VARCHAR), 'gw[0-9]{2} [A-Za-z]+') THEN CAST(value AS VARCHAR) END AS v
        FROM topic_records WHERE topic = 'gateway-status') WHERE v IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN status = lag(status) OVER (PARTITION BY gateway ORDER BY t, p, o) THEN 0 ELSE 1 END AS opens FROM messages
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY gateway ORDER BY t, p, o ROWS UNBOUNDED PRECEDING) AS no FROM marked
), periods AS (
  SELECT gateway, CAST(no AS BIGINT) AS period_no, min(status) AS status, min(t) AS period_start, count(*) AS messages FROM numbered GROUP BY ALL
), closed AS (
  SELECT *, lead(period_start) OVER (PARTITION BY gateway ORDER BY period_no) AS period_end FROM periods
), placed AS (
  SELECT c.gateway, c.period_no, count(*) AS n FROM readings r ASOF JOIN closed c ON r.feed = c.gateway AND r.pt >= c.period_start GROUP BY ALL
)
SELECT gateway, period_no, status, period_start, period_end, messages, coalesce(n, 0) AS readings
FROM closed LEFT JOIN placed USING (gateway, period_no)
