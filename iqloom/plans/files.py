"""Queries that read capture files or maintain stored tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from iqloom.constants import FEATURE_TABLE_COLUMNS, IQ_PROFILE, LABEL
from iqloom.jobs import features, ingest
from iqloom.operators import audit
from iqloom.sources import capture_files, feature_csv
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import new_run_folder
from iqloom.streaming.folder import start_folder_watch

BACKFILL_END = datetime(2025, 7, 1, tzinfo=timezone.utc)


def read_iq_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples of each signal file, with counts of trailing bytes and non-finite samples."""
    return capture_files.read_iq_files(Inputs(spark, folder).read("signal_files"))


def read_capture_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the six metadata fields of each sidecar and flag whether the file is readable."""
    return capture_files.read_sidecars(
        Inputs(spark, folder).read("sidecar_files")
    ).drop("modified_at")


def read_truth_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transmitted symbols from each ground-truth file and flag whether the file is readable."""
    return capture_files.read_truth_symbols(
        Inputs(spark, folder).read("symbol_files")
    ).drop("modified_at")


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each feature CSV line into twelve columns. Malformed lines are flagged and quarantined."""
    lines = Inputs(spark, folder).read("feature_lines")
    return features.load_feature_lines(lines, new_run_folder(spark, "feature-lines"))


def parse_capture_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the scheme, capture number and timestamp from each signal file name and check against its sidecar."""
    inputs = Inputs(spark, folder)
    return audit.parse_capture_names(
        inputs.read("signal_files"), inputs.read("sidecar_files"), inputs.catalogue
    )


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each signal file, valid or not, to the label, SNR and ground truth from its sidecar and symbol files."""
    inputs = Inputs(spark, folder)
    inspected = audit.inspect_signals(inputs.capture_folder(), inputs.catalogue)
    return inspected.select(
        "capture_id", "status", LABEL, "snr_db", "n_samples", "truth"
    )


def validate_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file in the capture folder as valid, corrupt, incomplete or orphaned."""
    inputs = Inputs(spark, folder)
    return ingest.validate_folder(
        inputs.capture_folder(), inputs.catalogue, new_run_folder(spark, "validate")
    )


def ingest_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's valid captures into one table and quarantine the invalid files."""
    inputs = Inputs(spark, folder)
    stored = ingest.ingest_folder(
        inputs.capture_folder(), inputs.catalogue, new_run_folder(spark, "ingest")
    )
    return stored.drop("captured_at")


def watch_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run a streaming ingest and return each complete capture with the arrival time of its last file."""
    job = start_folder_watch(
        Inputs(spark, folder), new_run_folder(spark, "watch")
    ).wait()
    n_symbols = size("truth").alias("n_symbols")
    return (
        job.table("captures")
        .read()
        .select("capture_id", LABEL, "snr_db", "n_samples", n_symbols, "ready_at")
    )


def write_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated captures, with samples, ground truth and metadata, to a table and read it back."""
    return ingest.store_captures(
        Inputs(spark, folder).read("captures"), new_run_folder(spark, "store-captures")
    )


def merge_new_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the folder's files into a stored copy of the captures and return each capture's merge outcome."""
    inputs = Inputs(spark, folder)
    output = new_run_folder(spark, "merge")
    ingest.store_captures(inputs.read("captures"), output)
    return ingest.merge_folder(inputs.capture_folder(), inputs.catalogue, output)


def export_capture_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sidecar fields of each stored capture to CSV and read them back."""
    exported = ingest.export_metadata(
        Inputs(spark, folder).read("captures"), new_run_folder(spark, "export")
    )
    return exported.withColumnRenamed("timestamp", "epoch_ms")


def archive_stream_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Store each stream chunk as a labelled capture so that the capture jobs can run on live recordings."""
    inputs = Inputs(spark, folder)
    output = new_run_folder(spark, "archive")
    return ingest.archive_chunks(
        inputs.read("stream_samples"), inputs.read("transmissions"), output
    )


def extract_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write bit-profile features, error rates and throughput of the folder's captures to CSV and read them back."""
    inputs = Inputs(spark, folder)
    return features.extract_bit_features(
        inputs.capture_folder(), inputs.receiver, new_run_folder(spark, "extract")
    )


def extract_shaped_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build bit-profile training rows from pulse-shaped recordings, using each recording's receiver settings."""
    inputs = Inputs(spark, folder)
    output = new_run_folder(spark, "shaped")
    return features.extract_shaped_features(
        inputs.read("shaped_captures"), inputs.catalogue, output
    )


def write_feature_table(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Export the training table as CSV to the same folder `runs` times, then read the folder back."""
    output = new_run_folder(spark, "feature-csv")
    for _ in range(runs):
        feature_csv.write_feature_csv(
            Inputs(spark, folder).read("feature_rows"), output, IQ_PROFILE
        )
    lines = spark.read.text(
        output, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).toDF("line_text")
    return feature_csv.parse_feature_lines(lines, key=()).select(
        "valid", *FEATURE_TABLE_COLUMNS
    )


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the I/Q-profile training table from the stored captures, write it to CSV and read it back."""
    inputs = Inputs(spark, folder)
    output = new_run_folder(spark, "features")
    return features.build_iq_features(
        inputs.read("captures"), inputs.receiver, output, "csv"
    )


def refresh_feature_table(
    spark: SparkSession, folder: str, backfill_end: datetime = BACKFILL_END
) -> DataFrame:
    """Build an I/Q-profile feature table in two runs: a backfill of older captures, then an incremental load."""
    inputs = Inputs(spark, folder)
    output = new_run_folder(spark, "refresh")
    captures = inputs.read("captures")
    features.refresh_iq_features(
        captures.filter(col("captured_at") < backfill_end), inputs.receiver, output
    )
    return features.refresh_iq_features(captures, inputs.receiver, output)
