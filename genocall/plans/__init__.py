"""Whole jobs. Each public job takes ``(spark, data_dir)``, reads the study
tables in ``data_dir`` and returns a DataFrame; reference SQL for DuckDB sits
beside the jobs whose result SQL can state exactly."""
