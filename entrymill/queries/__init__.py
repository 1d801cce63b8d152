"""Predefined jobs and reports over a folder of Parquet tables.

Each function takes `(spark, sf_dir)`, where `sf_dir` contains the tables as `<name>.parquet`, and
returns a flat DataFrame. Jobs that produce output write it to a new folder under
`spark.checkpoint.dir` and return the data read back from there.

Where a result can be expressed in plain SQL, a constant next to the function holds the equivalent
DuckDB query. It documents the expected result, and the tests compare the two.
"""
