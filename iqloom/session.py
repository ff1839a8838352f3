"""SparkSession configuration tuned for tables with large sample arrays."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold megabytes of samples, so use a smaller reader batch size than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # For wide expressions, capturing every Python call site takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Executors hold several off-heap copies of each Arrow batch and retain that memory across stages.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The configuration only affects speed and memory use, never results."""
    builder = SparkSession.builder.appName("iqloom").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Rebind `df` to a copy of its session with a capped Arrow batch size, unless a limit is already set.

    The limit applies to every query built on the result. Streaming DataFrames are returned unchanged, as their
    job sets the limit.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    if df.isStreaming or spark.conf.get(BATCH_SETTING, None) is not None:
        return df
    limited_session = spark.newSession()
    for key, value in {
        *spark.conf.getAll.items(),
        (BATCH_SETTING, BATCH_BYTES),
    } - limited_session.conf.getAll.items():
        limited_session.conf.set(key, value)
    # Add a no-op filter, because dropping a view defined directly on `df` would also uncache it.
    df.filter(lit(view_name).isNotNull()).createGlobalTempView(view_name)
    try:
        return limited_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
