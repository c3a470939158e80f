"""Built-in queries over a folder of input tables.

Every query takes ``(spark, folder)``, where the folder contains one ``<table>.parquet`` for each of
``schemas.INPUT_TABLES``, and returns a DataFrame. Queries that run a job write its output to a
new folder under ``spark.checkpoint.dir``; the input folder is never modified.

Each ``*_sql`` module provides DuckDB reference SQL for testing the corresponding query module.
"""
