-- Registrations and inspections as text lines.
SELECT 'registration:' || sensor_id || '@' || site AS line FROM registrations
UNION ALL
SELECT 'inspection:' || CAST(inspection_id AS VARCHAR) || '@' || coalesce(outcome, 'null') FROM inspections
