-- Every inspection with every registration of its sensor number.
SELECT g.sensor_no, g.sensor_id, g.site, g.registered_at, i.inspection_id, i.inspector, i.outcome, i.inspected_at
FROM registrations g JOIN inspections i ON g.sensor_no = i.sensor_no
