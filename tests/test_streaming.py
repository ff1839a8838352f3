"""Streaming jobs produce the same tables regardless of row order, batching, interruptions and replays."""

import threading
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from iqloom.cli import QUERIES
from iqloom.plans import files_sql
from iqloom.sources.inputs import Inputs
from iqloom.sources.schemas import INPUT_SCHEMAS
from iqloom.streaming import folder, votes
from iqloom.streaming.job import Pace, StreamJob
from tests import awkward
from tests.feeds import SAMPLES, VOTES, run_in_micro_batches
from tests.support import assert_same_rows, run_sql, write_folder, write_table


def test_folder_watch_routes_each_signal_to_one_table_regardless_of_arrival_order(
    spark, awkward_folder, tmp_path
):
    feeds = ["signal_files", "sidecar_files", "symbol_files"]
    job = run_in_micro_batches(
        spark,
        folder.start_folder_watch,
        awkward.tables(),
        feeds,
        tmp_path,
        crash_before="quarantine",
    )
    get_expected = partial(run_sql, awkward_folder)
    ready_at_sql = (
        f"SELECT capture_id, ready_at FROM ({files_sql.WATCH_CAPTURE_FOLDER})"
    )
    for sql in (files_sql.INGEST_CAPTURE_FOLDER, ready_at_sql):
        assert_same_rows(
            job.table("captures")
            .read()
            .select(*get_expected(sql).column_names)
            .toArrow(),
            get_expected(sql),
        )
    signals_clause = f"FROM ({files_sql.VALIDATE_CAPTURE_FOLDER}) WHERE kind = 'signal' AND status SIMILAR TO"
    expected_quarantine = get_expected(
        f"SELECT file_path, status AS reason {signals_clause} '(bad|unknown)_.*'"
    )
    assert_same_rows(job.table("quarantine").read().toArrow(), expected_quarantine)
    expected_waiting = get_expected(
        f"SELECT file_path, status {signals_clause} 'no_.*'"
    )
    assert_same_rows(
        job.table("waiting").read().select("file_path", "status").toArrow(),
        expected_waiting,
    )


def test_stop_request_lets_running_batch_finish(spark, awkward_folder, tmp_path):
    stop_request = threading.Event()
    trigger = Pace(interval="1 second")

    def process_batch(batch):
        stop_request.set()
        threading.Event().wait(2)
        batch.table("copy").append(batch.rows)

    stream_df = Inputs(spark, awkward_folder).stream(VOTES, trigger.source_options)
    job = StreamJob("copy", stream_df, str(tmp_path), trigger, process_batch).wait(
        stop_request
    )
    assert not job.query.isActive and job.query.exception() is None
    assert (tmp_path / "checkpoints/copy/commits/0").exists()
    assert job.table("copy").read().count() == len(awkward.tables()[VOTES])


def test_maintenance_failure_stops_idle_job_and_propagates(spark, tmp_path):
    def fail_maintenance():
        raise OSError("a failure made up for the test")

    (tmp_path / f"{VOTES}.parquet").mkdir()
    stream_df = Inputs(spark, tmp_path).stream(VOTES, {})
    job = StreamJob(
        "idle",
        stream_df,
        f"{tmp_path}/out",
        Pace("500 milliseconds"),
        lambda batch: None,
        upkeep=fail_maintenance,
    )
    with pytest.raises(OSError, match="made up"):
        job.wait()
    assert not job.query.isActive


def test_idle_job_stops_immediately(spark, tmp_path):
    (tmp_path / f"{VOTES}.parquet").mkdir()
    job = votes.start_status_board(
        Inputs(spark, tmp_path), f"{tmp_path}/out", Pace(interval="1 second")
    )
    job.stop()
    assert not job.query.isActive and not job.table("board").exists()


@pytest.mark.parametrize(
    "name",
    "watch_capture_folder chunk_stream_by_count chunk_stream_by_time stream_chunk_features verify_stream "
    "metric_history write_reports upsert_chunk_decisions stream_status_board live_accuracy_windows".split(),
)
def test_empty_sources_produce_empty_table(spark, tmp_path, name):
    for table in INPUT_SCHEMAS.keys() - {"schemes"}:
        (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_restart_recomputes_sweeps_only_when_samples_change(spark, tmp_path):
    tables = awkward.tables()
    inputs = Inputs(spark, write_folder(tmp_path, tables))

    def run_and_read_sweep_manifests():
        votes.start_metric_history(inputs, f"{tmp_path}/out").wait()
        return {path.read_text() for path in tmp_path.glob("out/sweeps/_table-?.json")}

    initial_manifests = run_and_read_sweep_manifests()
    assert run_and_read_sweep_manifests() == initial_manifests
    write_table(tmp_path / f"{SAMPLES}.parquet", SAMPLES, tables[SAMPLES][:50])
    assert run_and_read_sweep_manifests() != initial_manifests


def test_table_written_by_another_job_is_not_treated_as_replay(
    spark, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    stream_df = inputs.stream(VOTES, {})
    StreamJob(
        "other",
        stream_df,
        str(tmp_path),
        Pace(),
        lambda batch: batch.table("history").append(batch.rows),
    ).wait()
    with pytest.raises(StreamingQueryException, match="written by another job"):
        votes.start_metric_history(inputs, str(tmp_path)).wait()
