"""Structured Streaming job runner with exactly-once table writes per micro-batch."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from iqloom.functions.sql import literal
from iqloom.session import BATCH_BYTES, BATCH_SETTING
from iqloom.sources.filesystem import Staging
from iqloom.sources.table import Table
from iqloom.sources.workspace import cached

# Streaming query defaults, applied unless already set on the session. RocksDB keeps state on disk, and with
# changelog checkpointing each batch persists only the keys it modified.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because the second could drop late rows. No watermark is used here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Without this, an availableNow query that also has a Python source reads all files in a single batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    # Each task passes entire chunks through several Python workers.
    BATCH_SETTING: str(BATCH_BYTES),
}

# A streaming query runs in its own session. Its micro-batches are regular queries that vary widely in size, so
# enable AQE to coalesce shuffle partitions and split skewed ones, including for cached plans.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Collect a small batch's keys in one Spark job instead of scanning one partition, then four, and so on.
    "spark.sql.limit.initialNumPartitions": "256",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a job's file sources.

    Without an `interval` (e.g. "15 seconds"), the job processes all available files and terminates. Each batch
    reads up to `max_files` files per source if set, otherwise up to `max_bytes`. The rest go to later batches.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 << 30

    @property
    def source_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        # By default Spark ignores files over a week older than the newest one, even if they have only just arrived.
        return {
            "maxFileAge": "36500d",
            **{name: str(value) for name, value in rate_limit.items()},
        }

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. A replay after a failure receives the same rows and skips tables already written.

    `described` is set once the job's batch function has returned and only the `pending` writes remain.
    """

    rows: DataFrame
    number: int
    job: StreamJob
    cleanup: ExitStack
    pending: list[Future] = field(default_factory=list)
    described: threading.Event = field(default_factory=threading.Event)

    def feed(self, name: str) -> DataFrame:
        """Return the rows from one of the feeds passed to `union_feeds`."""
        return self.rows.filter(col(name).isNotNull()).select(f"{name}.*")

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch ends."""
        return self.cleanup.enter_context(cached(df))

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow DataFrame to staging files that are deleted when the batch ends.

        Unlike a cache, the files survive executor loss and truncate lineage, so downstream tasks don't ship the models.
        """
        staging = Staging.create(df.sparkSession, self.job.checkpoint)
        self.cleanup.callback(staging.remove)
        df.write.parquet(staging.folder)
        return df.sparkSession.read.schema(df.schema).parquet(staging.folder)

    def meanwhile(self, write_fn: Callable[..., None], *args, **kwargs) -> None:
        """Submit a write to run concurrently. The batch waits for all writes and fails if any of them fails."""
        pool = ThreadPoolExecutor(1)
        thread_target = inheritable_thread_target(self.rows.sparkSession)(write_fn)
        self.pending.append(
            self.cleanup.enter_context(pool).submit(thread_target, *args, **kwargs)
        )

    def table(self, name: str) -> Table:
        """Return one of the job's tables, bound to this batch for idempotent writes."""
        return Table(
            self.rows.sparkSession,
            self.job.table(name).path,
            (self.job.query.id, self.number),
        )


class StreamJob:
    """A running streaming query. It checkpoints under `output`, so restarting with the same directory resumes it.

    In `update` mode, each batch contains the changed rows of the stream's aggregation. Tables are stored by name
    under `output` unless `paths` overrides their location. If `pace` has an interval, the `upkeep` maintenance
    callback runs after every interval, with or without new data, and any error it raises fails the job. Jobs with
    different names can run concurrently in one directory as long as they write to different tables.
    """

    def __init__(
        self,
        name: str,
        stream_df: DataFrame,
        output: str,
        pace: Pace,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "update",
        paths: Mapping[str, str | None] | None = None,
        upkeep: Callable[[], None] | None = None,
    ):
        self.spark = stream_df.sparkSession
        self.name = name
        self.output = output
        self.checkpoint = f"{output}/checkpoints/{name}"
        self._paths = paths or {}
        self._schema = stream_df.schema
        self._update = process_batch
        self._busy = threading.Lock()
        self._last_begun = -1
        self._keeper: threading.Thread | None = None
        self._upkeep_failure: Exception | None = None
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**pace.trigger)
        with self._busy, _apply_stream_settings(self.spark):
            self.query = writer.outputMode(mode).foreachBatch(self._run_batch).start()
        if upkeep and pace.interval:
            self._keeper = threading.Thread(
                target=self._keep_up, args=(upkeep, pace.interval), daemon=True
            )
            self._keeper.start()

    def table(self, name: str) -> Table:
        return Table(self.spark, self._paths.get(name) or f"{self.output}/{name}")

    def wait(self, stop_event: threading.Event | None = None) -> StreamJob:
        """Block until the query ends, fails, or is stopped via `stop_event`. The job's tables exist on return."""
        while not self.query.awaitTermination(1):
            if stop_event is not None and stop_event.is_set():
                self.stop()
        self._finish_upkeep()
        if self._last_begun < 0:
            # No files arrived. Run an empty batch with ID -1 to create missing tables; existing tables skip it.
            self._apply(self.spark.createDataFrame([], self._schema).limit(0), -1)
        return self

    def stop(self) -> None:
        """Stop after the in-flight batch commits. A batch that starts during shutdown is replayed on restart."""
        self._stop_query()
        self._finish_upkeep()

    def _keep_up(self, upkeep: Callable[[], None], interval: str) -> None:
        try:
            interval_seconds = (
                self.spark.sql(f"SELECT INTERVAL {literal(interval)}")
                .first()[0]
                .total_seconds()
            )
            while not self.query.awaitTermination(max(interval_seconds, 1)):
                upkeep()
        except Exception as exc:
            self._upkeep_failure = exc
            self._stop_query()

    def _finish_upkeep(self) -> None:
        if self._keeper:
            self._keeper.join()
        if self._upkeep_failure:
            raise self._upkeep_failure

    def _stop_query(self) -> None:
        current_batch_id = self._last_begun
        while self.query.isActive and self._last_committed() < current_batch_id:
            time.sleep(0.05)
        self.query.stop()
        with self._busy:
            return

    def _last_committed(self) -> int:
        progress = self.query.lastProgress
        # An idle progress report has the ID of the next batch and no addBatch duration.
        return (
            -1
            if progress is None
            else progress.batchId - ("addBatch" not in progress.durationMs)
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for key, value in BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        with self._busy:
            self._last_begun = batch_id
            self._apply(batch_df, batch_id)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            batch = MicroBatch(batch_df, batch_id, self, cleanup)
            try:
                self._update(batch)
            finally:
                batch.described.set()
                wait(batch.pending)
            for future in batch.pending:
                future.result()


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union several streams so they share a checkpoint. Each row becomes a struct column named after its feed."""
    struct_dfs = (df.select(struct("*").alias(name)) for name, df in feeds.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config on start, so they can be unset after."""
    with _STREAM_START_LOCK, ExitStack() as cleanup:
        for key in STREAM_SETTINGS.keys() - spark.conf.getAll.keys():
            spark.conf.set(key, STREAM_SETTINGS[key])
            cleanup.callback(spark.conf.unset, key)
        yield
