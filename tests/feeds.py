"""Helpers for testing streaming jobs with out-of-order data, late files and injected failures."""

import os
import random
from collections.abc import Callable, Sequence
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from iqloom.constants import CHUNK_SAMPLES
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.streaming.job import Pace, StreamJob
from tests.support import write_table

SAMPLES = "stream_samples"
VOTES = "chunk_votes"
LOG = "transmissions"


def make_synthetic_feed(spark, feed_name, start, end):
    """Generate either votes (one per chunk across 50 streams) or samples (500 per chunk of a single stream)."""
    prediction_exprs = ["'BPSK' rf_pred", "'QPSK' gb_pred", "'BPSK' svm_pred"]
    exprs_by_feed = {
        VOTES: [
            "id vote_id",
            "id % 50 stream_id",
            "id div 50 chunk_no",
            "timestamp_seconds(id) voted_at",
            *prediction_exprs,
        ],
        SAMPLES: [
            "1L stream_id",
            f"id div 500 * {CHUNK_SAMPLES} + id % 500 sample_idx",
            "float(id) i",
            "0F q",
        ],
    }
    return spark.range(start, end).selectExpr(*exprs_by_feed[feed_name])


def run_in_micro_batches(
    spark,
    start_job: Callable[..., StreamJob],
    tables: dict,
    feed_names: Sequence[str],
    folder: Path,
    crash_before: str,
) -> StreamJob:
    """Run a job on the feeds' rows shuffled into three micro-batches, with the other tables as static inputs.

    The last files arrive after the first run ends, with modification times far older than the earlier files. The
    second run fails just before committing the `crash_before` table, and a third run recovers from the failure.
    """
    rng = random.Random(5)
    shuffled_feeds = {
        name: rng.sample(tables[name], len(tables[name])) for name in feed_names
    }
    for name in tables.keys() - shuffled_feeds.keys():
        write_table(folder / f"{name}.parquet", name, tables[name])

    def write_batch_files(batch_idx: int, modified_at: int) -> None:
        for name, rows in shuffled_feeds.items():
            path = folder / f"{name}.parquet" / f"{batch_idx}.parquet"
            write_table(path, name, rows[batch_idx::3])
            os.utime(path, (modified_at, modified_at))

    def run_job() -> StreamJob:
        return start_job(
            Inputs(spark, folder), output=f"{folder}/out", pace=Pace(max_files=1)
        ).wait()

    original_commit = Table._commit

    def commit_or_crash(table: Table, record: dict) -> None:
        if table.path.endswith(f"/{crash_before}"):
            raise OSError("a failure made up for the test")
        original_commit(table, record)

    write_batch_files(0, 1_700_000_000)
    write_batch_files(1, 1_700_000_001)
    run_job()
    write_batch_files(2, 1_600_000_000)
    with patch.object(Table, "_commit", commit_or_crash), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run_job()
    return run_job()
