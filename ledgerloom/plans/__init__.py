"""Jobs over the input tables, one module per domain.

Every job is ``job(spark, input_dir) -> DataFrame``: it reads the raw tables of
``input_dir`` (``<table>.parquet``) with their declared schemas, runs the
domain's operators, writes whatever the job publishes below the session's work
folder (``spark.checkpoint.dir``) and returns the result.  Where a job's answer
can be stated in SQL, the module keeps that SQL beside it as a constant; the
tests run it in DuckDB over the same files and compare.
"""
