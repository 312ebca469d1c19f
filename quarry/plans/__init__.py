"""End-to-end jobs over named input tables, one module per domain.

Every job takes ``(spark, data_dir, ...parameters)`` and returns a DataFrame; ``data_dir`` holds
the input tables as ``<name>.parquet``. ``*_sql`` modules hold reference SQL for the jobs
whose result SQL can state.
"""
