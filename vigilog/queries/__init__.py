"""Built-in queries over a data folder that stores its tables as ``<name>.parquet``.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that save
intermediate tables write them to a new folder under ``spark.checkpoint.dir``, or to the folder
given as ``tables``. When rerun on the same folder, merge queries resume from its saved state.

Each module's companion ``*_sql`` module defines the equivalent DuckDB SQL, used by the tests.
"""
