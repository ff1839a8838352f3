"""Python workers hold only a few MB of samples at a time, regardless of partition size. All signals are synthetic."""

import re

import pytest

from iqloom.constants import LABEL
from iqloom.functions import arrow
from iqloom.jobs import features, ingest
from iqloom.operators import shaped
from iqloom.sources.capture_files import CaptureFolder
from iqloom.streaming.job import Pace, StreamJob
from tests.awkward import SIDECAR_HEADER
from tests.support import npy_bytes


@pytest.fixture(autouse=True)
def large_batches_fail(spark, monkeypatch):
    original_cells = arrow._cells

    def checked_cells(column):
        if column.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {column.nbytes} bytes")
        return original_cells(column)

    monkeypatch.setattr(arrow, "_cells", checked_cells)
    yield
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.fixture
def captures(spark):
    """Return a single-partition DataFrame with 8 MB each of I and Q samples."""
    array_exprs = (
        "array_repeat(1F, 20000) i",
        "array_repeat(0F, 20000) q",
        "array(0) truth",
    )
    return spark.range(100, numPartitions=1).selectExpr(
        "string(id) capture_id", f"'BPSK' {LABEL}", *array_exprs
    )


def test_stream_processes_samples_in_small_batches(spark, captures, receiver, tmp_path):
    captures.write.parquet(f"{tmp_path}/feed")
    stream_df = spark.readStream.schema(captures.schema).parquet(f"{tmp_path}/feed")
    sweeps = []

    def process_batch(batch):
        sweeps.extend(
            batch.rows.select(receiver.sweep("i", "q", "truth", LABEL)).collect()
        )

    StreamJob("sweep", stream_df, str(tmp_path), Pace(), process_batch).wait()
    assert len(sweeps) == 100


@pytest.fixture
def folder(spark):
    """Return a capture folder with 8 MB of signals in a single partition."""

    def make_files_df(path_format, content_expr):
        ids_df = spark.range(100, numPartitions=1)
        return ids_df.selectExpr(
            f"format_string('{path_format}', id) file_path",
            "now() modified_at",
            content_expr,
        )

    return CaptureFolder(
        make_files_df(
            "signals/%d.dat",
            "unhex(repeat('0000803F00000040', 10000 + int(id))) file_bytes",
        ),
        make_files_df(
            "metadata/%d.csv",
            f"'{SIDECAR_HEADER}\\nBPSK,1,1,1,x,' || id || '.npy' file_text",
        ),
        make_files_df("%d.npy", f"X'{npy_bytes([1]).hex()}' file_bytes"),
    )


def test_merge_decodes_signals_in_small_batches(spark, folder, catalogue, tmp_path):
    merged_df = ingest.merge_folder(folder, catalogue, str(tmp_path))
    assert (
        merged_df.filter(
            "outcome = 'inserted' AND n_samples = 10000 + int(capture_id)"
        ).count()
        == 100
    )
    assert merged_df.sparkSession is spark


@pytest.fixture
def recordings(captures):
    receiver_exprs = ("array(1D) taps", "0 sample_offset", "false differential")
    return captures.selectExpr(
        "*", "bigint(capture_id) recording_id", "20D snr_db", *receiver_exprs
    )


def test_recovery_uses_small_batches_and_one_worker(recordings, catalogue, capsys):
    recovered_df = shaped.recover_shaped(recordings, catalogue)
    recovered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.ber == row.plain_ber is not None for row in recovered_df.collect()] == [
        True
    ] * 100


def test_recovery_curve_uses_small_batches_and_one_worker(
    recordings, catalogue, capsys
):
    curve_df = shaped.recovery_by_snr(recordings, catalogue)
    curve_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row[:3] for row in curve_df.collect()] == [("BPSK", 20, 100)]


def test_iq_features_are_built_in_small_batches(spark, captures, receiver, tmp_path):
    features_df = features.build_iq_features(captures, receiver, str(tmp_path))
    assert features_df.filter("mean = 1 AND ber IS NOT NULL").count() == 100
    assert features_df.sparkSession is spark


def test_ingest_decodes_signals_in_small_batches(spark, folder, catalogue, tmp_path):
    ingested_df = ingest.ingest_folder(folder, catalogue, str(tmp_path))
    assert ingested_df.filter("size(i) = 10000 + int(capture_id)").count() == 100
    assert ingested_df.sparkSession is spark


def test_bit_features_are_extracted_in_small_batches(spark, folder, receiver, tmp_path):
    features_df = features.extract_bit_features(folder, receiver, str(tmp_path))
    assert features_df.filter("ber IS NOT NULL").count() == 100
    assert features_df.sparkSession is spark


def test_bit_feature_extraction_uses_one_worker_per_task(
    folder, receiver, tmp_path, monkeypatch, capsys
):
    original_bit_feature_table = features.bit_feature_table

    def build_and_explain(*args):
        features_df = original_bit_feature_table(*args)
        features_df.explain()
        return features_df

    monkeypatch.setattr(features, "bit_feature_table", build_and_explain)
    assert features.extract_bit_features(folder, receiver, str(tmp_path)).count() == 100
    stages = re.split(r"\bExchange|BroadcastExchange", capsys.readouterr().out)
    assert max(stage.count("ArrowEvalPython") for stage in stages) == 1
