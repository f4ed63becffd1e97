"""Named queries: functions that take ``(spark, data_dir)`` and run a job over a directory of tables.

``data_dir`` contains one ``<table>.parquet`` file or directory per source table. Queries that write
output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
For queries that can be expressed in plain SQL, ``sql/<query>.sql`` contains the DuckDB equivalent.
"""
