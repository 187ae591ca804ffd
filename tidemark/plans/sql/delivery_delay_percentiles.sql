WITH delays AS (
  SELECT feed, epoch_us(pt) - ts * 1000000 AS us FROM readings
)
SELECT feed, count(*) AS readings, quantile_disc(us, 0.5) AS p50_us, quantile_disc(us, 0.99) AS p99_us
FROM delays GROUP BY GROUPING SETS ((feed), ()) HAVING count(*) > 0
