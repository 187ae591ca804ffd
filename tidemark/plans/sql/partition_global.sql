-- All registrations in partition 0.
SELECT sensor_no, sensor_id, site, river, registered_at, CAST(0 AS INTEGER) AS partition FROM registrations
