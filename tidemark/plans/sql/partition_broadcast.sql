-- Every registration once per partition 0 and 1.
SELECT sensor_no, sensor_id, site, river, registered_at, CAST(p AS INTEGER) AS partition
FROM registrations CROSS JOIN (VALUES (0), (1)) v(p)
