"""Scratch space and checkpointing in the cluster's shared folder, `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. If none is configured, only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="iqloom-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique scratch path for this run."""
    return f"{get_shared_folder(spark)}/iqloom/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
