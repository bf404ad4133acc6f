"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``, and can be safely
rerun against the same output. On a rerun, table and streaming jobs resume unfinished work and
process new input, while report and model jobs write a new version.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries used by the tests.
"""
