WITH faults AS (
  SELECT inspection_id, sensor_no, inspected_at, epoch_us(inspected_at) AS t,
         CASE WHEN sensor_no BETWEEN 0 AND 999999999 THEN 'ws' || lpad(CAST(sensor_no AS VARCHAR), 9, '0') END AS id
  FROM inspections WHERE lower(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) = 'fault'
), near AS (
  SELECT f.inspection_id, r.ts * 1000000 >= f.t AS after, r.vc, r.vc IS NOT NULL AND r.vc <> 32767 AS ok
  FROM faults f JOIN readings r ON r.id = f.id
   AND r.ts * 1000000 >= f.t - 86400000000 AND r.ts * 1000000 < f.t + 86400000000
), counted AS (
  SELECT inspection_id, count(*) FILTER (NOT after) AS rb, count(*) FILTER (NOT after AND ok) AS vb, avg(vc) FILTER (NOT after AND ok) AS ab,
         count(*) FILTER (after) AS ra, count(*) FILTER (after AND ok) AS va, avg(vc) FILTER (after AND ok) AS aa
  FROM near GROUP BY 1
)
SELECT f.inspection_id, f.sensor_no, f.inspected_at, coalesce(rb, 0) AS readings_before, coalesce(vb, 0) AS valid_before, ab AS avg_vc_before,
       coalesce(ra, 0) AS readings_after, coalesce(va, 0) AS valid_after, aa AS avg_vc_after
FROM faults f LEFT JOIN counted c USING (inspection_id)
