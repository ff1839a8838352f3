"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that write output use a new folder under `spark.checkpoint.dir`; to choose the output path, call the
job in `iqloom.jobs` or `iqloom.streaming`. The `*_sql` modules contain simple reference implementations in
DuckDB SQL, and the tests check that both produce the same results.
"""
