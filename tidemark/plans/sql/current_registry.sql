-- The latest registration of every sensor, with a site key ignoring case and trailing spaces.
SELECT sensor_no, sensor_id, site, lower(rtrim(site, ' ')) AS site_key, river, registered_at, registrations
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_no ORDER BY registered_at DESC, site DESC, river DESC NULLS LAST) AS r,
    count(*) OVER (PARTITION BY sensor_no) AS registrations
  FROM registrations
) WHERE r = 1
