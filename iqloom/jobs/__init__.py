"""Batch jobs that read their inputs and write one or more tables to an output folder."""
