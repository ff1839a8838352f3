"""Test the outputs and idempotency of the ingest and feature jobs."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from iqloom.constants import FEATURE_TABLE_COLUMNS, SCHEME_NAMES
from iqloom.jobs import features, ingest
from iqloom.plans import files, files_sql
from iqloom.sources.feature_csv import parse_feature_lines, read_lines
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from tests import awkward
from tests.support import assert_same_rows, run_sql, write_folder


@pytest.fixture
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


def read_csv_header(table):
    with next(Path(table.path).glob("*.csv")).open() as csv_file:
        return next(csv.reader(csv_file))


def test_ingest_partitions_by_scheme_quarantines_and_is_idempotent(
    spark, inputs, catalogue, tmp_path
):
    for _ in range(2):
        ingest.ingest_folder(inputs.capture_folder(), catalogue, tmp_path)
    captures = Table(spark, tmp_path / "captures")
    expected = run_sql(inputs.folder, files_sql.INGEST_CAPTURE_FOLDER)
    assert_same_rows(captures.read().select(*expected.column_names).toArrow(), expected)
    assert {path.name for path in Path(captures.path).glob("mod*")} == {
        f"modulation_type={name}" for name in SCHEME_NAMES
    }
    rejected_sql = f"""
        SELECT kind, file_path, status AS reason FROM ({files_sql.VALIDATE_CAPTURE_FOLDER})
        WHERE status NOT IN ('ok', 'linked', 'ignored')
    """
    quarantine = Table(spark, tmp_path / "quarantine").read().toArrow()
    assert_same_rows(quarantine, run_sql(inputs.folder, rejected_sql))
    assert len(quarantine["reason"].unique()) == 7


@pytest.mark.parametrize(
    "job", [ingest.ingest_folder, ingest.merge_folder, features.extract_bit_features]
)
def test_each_signal_file_is_read_once(spark, inputs, tmp_path, job):
    folder = inputs.capture_folder()
    read_count = spark.sparkContext.accumulator(0)

    @udf("binary")
    def count_reads(content):
        read_count.add(1)
        return content

    signals_df = folder.signal_files.filter("file_path LIKE 'signals/_%.dat'")
    folder = folder._replace(
        signal_files=signals_df.withColumn("file_bytes", count_reads("file_bytes"))
    )
    job(
        folder,
        inputs.receiver if job is features.extract_bit_features else inputs.catalogue,
        tmp_path,
    )
    assert read_count.value == signals_df.count() > 0
    rejected_sql = f"""
        SELECT kind, file_path, status AS reason FROM ({files_sql.VALIDATE_CAPTURE_FOLDER})
        WHERE status NOT IN ('ok', 'linked', 'ignored')
    """
    assert_same_rows(
        Table(spark, tmp_path / "quarantine").read().toArrow(),
        run_sql(inputs.folder, rejected_sql),
    )


def test_strict_ingest_fails_before_publishing_captures(
    spark, inputs, catalogue, tmp_path
):
    with pytest.raises(ingest.MissingFileError, match="no_sidecar|no_truth"):
        ingest.ingest_folder(inputs.capture_folder(), catalogue, tmp_path, strict=True)
    assert not Table(spark, tmp_path / "captures").exists()


@pytest.mark.parametrize(
    "query", [files.ingest_capture_folder, files.watch_capture_folder]
)
def test_files_on_disk_and_file_tables_give_same_results(
    spark, awkward_folder, tmp_path, query
):
    tables = awkward.tables()
    for name, _, content in (
        tables["signal_files"] + tables["sidecar_files"] + tables["symbol_files"]
    ):
        if name.isascii():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content or b""
            )
    expected_df = (
        query(spark, awkward_folder).filter("capture_id != 'größe'").drop("ready_at")
    )
    assert_same_rows(
        query(spark, str(tmp_path)).drop("ready_at").toArrow(), expected_df.toArrow()
    )


def test_merge_upserts_whole_captures_and_is_idempotent(
    spark, inputs, catalogue, tmp_path
):
    ingest.store_captures(inputs.read("captures"), tmp_path)
    ingest.merge_folder(inputs.capture_folder(), catalogue, tmp_path)
    merged_df = Table(spark, tmp_path / "captures").read()
    incoming = run_sql(
        inputs.folder,
        f"SELECT capture_id, i, q, truth FROM ({files_sql.INGEST_CAPTURE_FOLDER})",
    )
    upserted_df = merged_df.filter(
        merged_df.capture_id.isin(incoming["capture_id"].to_pylist())
    )
    assert_same_rows(upserted_df.select(*incoming.column_names).toArrow(), incoming)

    outcomes_df = ingest.merge_folder(inputs.capture_folder(), catalogue, tmp_path)
    assert {row.outcome for row in outcomes_df.collect()} == {"updated", "kept"}
    assert_same_rows(
        Table(spark, tmp_path / "captures").read().toArrow(), merged_df.toArrow()
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_repeated_merges_leave_no_duplicates_for_parquet_readers(
    spark, inputs, catalogue, tmp_path, partitioned
):
    if partitioned:
        ingest.ingest_folder(inputs.capture_folder(), catalogue, tmp_path)
    else:
        ingest.store_captures(inputs.read("captures"), tmp_path)
    for _ in range(2):
        merged_ids = (
            ingest.merge_folder(inputs.capture_folder(), catalogue, tmp_path)
            .select("capture_id")
            .collect()
        )
        parquet_ids = (
            spark.read.parquet(f"{tmp_path}/captures").select("capture_id").collect()
        )
        assert sorted(parquet_ids) == sorted(set(merged_ids))


def test_job_output_can_be_read_by_downstream_jobs(spark, inputs, catalogue, tmp_path):
    n_captures = ingest.ingest_folder(
        inputs.capture_folder(), catalogue, tmp_path
    ).count()
    assert (
        ingest.merge_folder(inputs.capture_folder(), catalogue, tmp_path).count()
        == n_captures
    )
    captures_df = Inputs(spark, tmp_path).read("captures")
    assert (
        features.refresh_iq_features(captures_df, inputs.receiver, tmp_path).count()
        == n_captures
    )


def test_refresh_without_new_captures_adds_no_rows(spark, inputs, receiver, tmp_path):
    first_run = features.refresh_iq_features(
        inputs.read("captures"), receiver, tmp_path
    ).toArrow()
    assert_same_rows(
        features.refresh_iq_features(
            inputs.read("captures"), receiver, tmp_path
        ).toArrow(),
        first_run,
    )
    assert Table(spark, tmp_path / "features").properties() == {"profile": "iq"}


def test_bit_features_write_csv_with_profile_that_iq_refresh_rejects(
    spark, inputs, receiver, tmp_path
):
    features.extract_bit_features(inputs.capture_folder(), receiver, tmp_path)
    table = Table(spark, tmp_path / "features")
    assert read_csv_header(table) == ["capture_id", *FEATURE_TABLE_COLUMNS, "raw_ber"]
    assert table.properties() == {"profile": "bits"}
    with pytest.raises(ValueError, match="'iq' features"):
        features.refresh_iq_features(inputs.read("captures"), receiver, tmp_path)


def test_exported_metadata_has_sidecar_header(spark, inputs, tmp_path):
    ingest.export_metadata(inputs.read("captures"), tmp_path)
    assert read_csv_header(Table(spark, tmp_path / "metadata")) == [
        "capture_id",
        *awkward.SIDECAR_HEADER.split(","),
    ]


def test_archive_deduplicates_quarantined_samples(spark, inputs, tmp_path):
    samples_df = inputs.read("stream_samples")
    ingest.archive_chunks(
        samples_df.union(samples_df), inputs.read("transmissions"), tmp_path
    )
    invalid_sql = "SELECT DISTINCT * FROM stream_samples WHERE (isfinite(i) AND isfinite(q)) IS NOT TRUE"
    assert_same_rows(
        Table(spark, tmp_path / "quarantine").read().toArrow(),
        run_sql(inputs.folder, invalid_sql),
    )


def test_archive_quarantines_samples_when_only_invalid_values_are_nan(spark, tmp_path):
    rows = [
        (
            1,
            idx,
            awkward.START,
            awkward.START,
            float("nan") if idx in (3, 11) else 1.0,
            2.0,
        )
        for idx in range(20)
    ]
    inputs = Inputs(
        spark, write_folder(tmp_path, {"stream_samples": rows * 2, "transmissions": []})
    )
    [archived] = ingest.archive_chunks(
        inputs.read("stream_samples"), inputs.read("transmissions"), tmp_path
    ).collect()
    quarantined = [
        row.sample_idx for row in Table(spark, tmp_path / "quarantine").read().collect()
    ]
    assert sorted(quarantined) == [3, 11] and sorted(
        archived.positions + quarantined
    ) == list(range(20))


def test_read_iq_files_includes_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "a folder/signals").mkdir(parents=True)
    sample_counts = {"empty": 0, "_under": 2, ".dot": 3, "_both": 0, "one": 1}
    for stem, n_samples in sample_counts.items():
        (tmp_path / f"a folder/signals/{stem}.dat").write_bytes(bytes(8 * n_samples))
    actual_df = files.read_iq_files(spark, f"{tmp_path}/a folder").select(
        "capture_id", "n_samples"
    )
    assert sorted(actual_df.collect()) == sorted(sample_counts.items())


def test_shaped_recordings_are_written_to_training_csv_or_quarantined(
    spark, inputs, catalogue, tmp_path
):
    for _ in range(2):
        features_df = features.extract_shaped_features(
            inputs.read("shaped_captures"), catalogue, tmp_path
        )
    csv_df = parse_feature_lines(read_lines(spark, f"{tmp_path}/features"))
    assert_same_rows(
        csv_df.select(*FEATURE_TABLE_COLUMNS).toArrow(),
        features_df.drop("recording_id").toArrow(),
        0,
    )
    assert Table(spark, tmp_path / "features").properties() == {"profile": "bits"}
    reasons = Counter(
        row.reason for row in Table(spark, tmp_path / "quarantine").read().collect()
    )
    assert reasons == {
        "bad_samples": 5,
        "unknown_scheme": 7,
        "bad_taps": 5,
        "bad_offset": 2,
        "unknown_coding": 1,
    }


def test_malformed_lines_are_quarantined_with_raw_text(spark, inputs, tmp_path):
    features.load_feature_lines(inputs.read("feature_lines"), tmp_path)
    invalid_sql = f"SELECT feature_lines.* FROM feature_lines NATURAL JOIN ({files_sql.READ_FEATURE_TABLE}) WHERE NOT valid"
    assert_same_rows(
        Table(spark, tmp_path / "quarantine").read().toArrow(),
        run_sql(inputs.folder, invalid_sql),
    )


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    for name, n_lines in {"a.csv": 3000, "b.csv": 5}.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, n_lines + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines = read_lines(session, str(tmp_path)).collect()
    assert len(lines) == 3005 and all(
        row.line_text == str(row.line_no) for row in lines
    )
