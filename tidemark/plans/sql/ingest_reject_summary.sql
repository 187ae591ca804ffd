WITH p AS (
  SELECT *, string_split(regexp_replace(regexp_replace(value, '^' || chr(65279), ''), ',+$', ''), ',') AS f FROM reading_lines
),
q AS (
  SELECT *, len(f) AS nf, f[1] AS fid,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS pts,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS pvc
  FROM p
),
c AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields' WHEN fid = '' THEN 'empty_id' WHEN pts IS NULL THEN 'bad_ts'
    WHEN pvc IS NULL THEN 'bad_vc' END AS reason FROM q
)
-- Rejected landed lines per file and first failing rule.
SELECT file, reason, count(*) AS line_count FROM c WHERE reason IS NOT NULL GROUP BY file, reason
