-- Registrations with partition sensor_no mod 3.
SELECT sensor_no, sensor_id, site, river, registered_at, CAST(((sensor_no % 3) + 3) % 3 AS INTEGER) AS partition FROM registrations
