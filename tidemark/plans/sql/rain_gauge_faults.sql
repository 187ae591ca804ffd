-- Per rain gauge and UTC day: null and fault readings and the valid rain total.
SELECT id, CAST(to_timestamp(ts - ((ts % 86400) + 86400) % 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS readings,
  count(*) FILTER (WHERE mm IS NULL) AS null_mm,
  count(*) FILTER (WHERE mm = 999) AS fault_mm,
  sum(CAST(mm AS BIGINT)) FILTER (WHERE mm IS NOT NULL AND mm <> 999) AS total_mm
FROM rainfall GROUP BY ALL
