"""Functions that return Column expressions, usable in both batch and streaming queries.

Parameters of type `str` accept a column name or any SQL expression. Frequently used functions are built from
SQL strings, which need a single JVM call, whereas each Column API operation needs about a dozen.
"""
