"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job store its tables and checkpoints in a new working directory, process all
available input, and return the job's output. Companion ``*_sql`` modules define the equivalent
DuckDB SQL, which the tests use as a reference for the expected results.
"""
