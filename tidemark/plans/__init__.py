"""Ready-to-run jobs over the sensor tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result.  Jobs that write
tables put them in a fresh folder below ``spark.checkpoint.dir`` and return
what they wrote.  Reference SQL for a job, where one exists, sits beside it in
``plans/sql/<job>.sql`` and is used by the tests.
"""
