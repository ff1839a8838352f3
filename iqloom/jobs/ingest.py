"""Jobs that ingest capture files and stream samples into capture tables and export their metadata."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, unix_millis, when

from iqloom.catalogue import Catalogue
from iqloom.constants import LABEL
from iqloom.functions.names import SIGNAL_FILE
from iqloom.operators.audit import (
    STATUS_OK,
    CAPTURE_COLUMNS,
    INCOMPLETE_STATUSES,
    decode_accepted_captures,
    decode_captures,
    audit_folder,
    inspect_signals,
    get_rejected_files,
)
from iqloom.operators.captures import deduplicate_captures, select_sidecar_fields
from iqloom.operators.chunks import chunks_to_captures
from iqloom.operators.samples import get_invalid_samples
from iqloom.sources.capture_files import CaptureFolder
from iqloom.sources.table import Table
from iqloom.sources.workspace import materialize


class MissingFileError(FileNotFoundError):
    """Raised in strict mode when a signal is missing its sidecar or truth file."""


def validate_folder(
    files: CaptureFolder, catalogue: Catalogue, output: str
) -> DataFrame:
    """Write the validation status of every file to the `audit` table."""
    audit = audit_folder(files, inspect_signals(files, catalogue))
    return Table(files.signal_files.sparkSession, f"{output}/audit").replace(audit)


def screen_folder(
    files: CaptureFolder,
    catalogue: Catalogue,
    output: str,
    name: str,
    strict: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda captures: captures,
    **write_options,
) -> DataFrame:
    """Write accepted captures to the table `name`, and rejected and orphan files to `quarantine`.

    The signals are read once for both outputs. `transform` maps each capture to an output row and must preserve
    `capture_id` and `status`. `write_options` are the same as for `Table.replace`. Invalid files don't fail the job
    unless `strict` is set and a valid signal is missing its sidecar or truth file. In that case only `quarantine`
    is updated.
    """
    rows = transform(
        decode_captures(inspect_signals(files, catalogue, decode=True), "status")
    )
    table = Table(files.signal_files.sparkSession, f"{output}/{name}")
    with table.replace_where(rows, "status", STATUS_OK, **write_options) as written:
        rejected = written.filter(col("status") != STATUS_OK).withColumn(
            "file_path", SIGNAL_FILE.path_of("capture_id")
        )
        _publish_quarantine(files, rejected, output, strict)
    return table.read()


def ingest_folder(
    files: CaptureFolder, catalogue: Catalogue, output: str, strict: bool = False
) -> DataFrame:
    """Write accepted captures to `captures`, partitioned by scheme, and rejected files to `quarantine`."""
    return screen_folder(
        files, catalogue, output, "captures", strict, partition_by=[LABEL]
    )


def store_captures(captures: DataFrame, output: str) -> DataFrame:
    """Write deduplicated captures, including invalid ones, to `captures` as the base table for later merges."""
    deduped = deduplicate_captures(captures).withColumns(
        {"epoch_ms": unix_millis("captured_at"), "n_samples": array_size("i")}
    )
    return Table(captures.sparkSession, f"{output}/captures").replace(
        deduped.select(*CAPTURE_COLUMNS)
    )


def merge_folder(files: CaptureFolder, catalogue: Catalogue, output: str) -> DataFrame:
    """Upsert the folder's accepted captures into `captures` and write rejected files to `quarantine`.

    The folder is read once, and only data files that contain an updated capture are rewritten. Returns a summary
    row for every stored capture, with its `outcome`: `inserted`, `updated` or `kept`.
    """
    inspected = materialize(inspect_signals(files, catalogue))
    _publish_quarantine(files, inspected, output)
    accepted = decode_accepted_captures(inspected)
    table = Table(files.signal_files.sparkSession, f"{output}/captures")
    existing = (table.read() if table.exists() else accepted.limit(0)).select(
        "capture_id", lit(True).alias("known")
    )
    outcome = when(col("known"), "updated").otherwise("inserted").alias("outcome")
    outcomes = materialize(
        accepted.join(existing, "capture_id", "left").select("capture_id", outcome)
    )
    table.merge(accepted, ["capture_id"])
    merged = table.read().withColumn("n_symbols", array_size("truth"))
    return merged.join(outcomes, "capture_id", "left").select(
        "capture_id",
        coalesce("outcome", lit("kept")).alias("outcome"),
        LABEL,
        "snr_db",
        "n_samples",
        "n_symbols",
    )


def export_metadata(captures: DataFrame, output: str) -> DataFrame:
    """Write the sidecar fields of every capture to `metadata` as CSV."""
    return Table(captures.sparkSession, f"{output}/metadata").replace(
        select_sidecar_fields(captures), "csv"
    )


def archive_chunks(
    samples: DataFrame, transmissions: DataFrame, output: str
) -> DataFrame:
    """Write every stream chunk to `captures` and non-finite samples to `quarantine`."""
    spark = samples.sparkSession
    Table(spark, f"{output}/quarantine").replace(get_invalid_samples(samples))
    return Table(spark, f"{output}/captures").replace(
        chunks_to_captures(samples, transmissions)
    )


def _publish_quarantine(
    files: CaptureFolder, inspected: DataFrame, output: str, strict: bool = False
) -> None:
    quarantine = Table(inspected.sparkSession, f"{output}/quarantine")
    rejected = quarantine.replace(get_rejected_files(audit_folder(files, inspected)))
    if strict and (
        incomplete := rejected.filter(col("reason").isin(*INCOMPLETE_STATUSES)).first()
    ):
        raise MissingFileError(
            f"{incomplete.file_path}: {incomplete.reason}; see {quarantine.path} for all"
        )
