-- Current state per sensor after all readings.
SELECT id, count(*) AS readings, count(vc) AS levels, sum(CAST(vc AS BIGINT)) AS sum_vc, max(vc) AS max_vc,
  max(seq) AS last_seq, arg_max(ts, seq) AS last_ts, arg_max_null(vc, seq) AS last_vc
FROM readings GROUP BY id
