"""Structured Streaming jobs. Each `start_*` function reads an input folder and maintains tables in an output folder.

Packets, log rows and corrected votes can arrive hours late and must never be dropped, so no job uses a watermark.
Small per-key data is kept in Spark's state store. Samples are too large for it, so they are stored in Parquet, one
packed row per chunk. In both the sample store and the output tables, a micro-batch rewrites only the files that
contain its keys.
"""
