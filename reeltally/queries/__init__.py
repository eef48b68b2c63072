"""Entry points for every job and report: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a warehouse, or a plain directory with one ``<table>.parquet`` per table. It is
never modified. Queries that run a job use a working copy under ``spark.checkpoint.dir`` and return
the job's output from that copy, so they serve as a dry run.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""
