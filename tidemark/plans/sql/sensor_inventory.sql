SELECT sensor_id, count(*) FILTER (t = 1) AS registrations, count(*) FILTER (t = 2) AS readings,
       count(*) FILTER (t = 3) AS rain_readings, count(*) FILTER (t = 4) AS inspections
FROM (
  SELECT sensor_id, 1 AS t FROM registrations UNION ALL SELECT id, 2 FROM readings UNION ALL SELECT id, 3 FROM rainfall
  UNION ALL SELECT 'ws' || CASE WHEN sensor_no < 100000000 THEN lpad(CAST(sensor_no AS VARCHAR), 9, '0') ELSE CAST(sensor_no AS VARCHAR) END, 4
  FROM inspections WHERE sensor_no >= 0
) GROUP BY sensor_id
