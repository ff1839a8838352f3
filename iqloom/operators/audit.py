"""Join the signal, sidecar and truth files of a capture folder and validate each capture."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    timestamp_millis,
    when,
)

from iqloom.catalogue import Catalogue
from iqloom.constants import LABEL
from iqloom.functions.names import SIDECAR_FILE, SIGNAL_FILE, parse_capture_key
from iqloom.sources.capture_files import (
    CaptureFolder,
    decode_samples,
    list_signals,
    read_sidecars,
    read_truth_symbols,
)

STATUS_OK = "ok"
STATUS_IGNORED = "ignored"
STATUS_LINKED = "linked"
STATUS_ORPHAN = "orphan"

BAD_SIGNAL_CONDITION = "n_samples = 0 OR n_nonfinite > 0"

# A signal with one of these statuses may still be accepted once the missing file arrives.
INCOMPLETE_STATUSES = ("no_sidecar", "no_truth")

# Columns of a stored capture table. `epoch_ms` is the raw timestamp from the sidecar.
CAPTURE_COLUMNS = (
    "capture_id",
    "captured_at",
    LABEL,
    "snr_db",
    "epoch_ms",
    "n_samples",
    "i",
    "q",
    "truth",
)

# Valid timestamp range (years 1 to 9999) in epoch milliseconds, inclusive.
TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def attach_labels(
    signals: DataFrame, sidecars: DataFrame, truths: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Join each signal to its sidecar fields and truth symbols, and add `status` and `ready_at`.

    The status is the first failed check, or `ok`. The small sidecar and truth files are joined first, so signals
    are shuffled only once, on their unique stem. If many sidecars reference one truth file, AQE splits the skewed key.
    """
    sidecars = sidecars.withColumnsRenamed(
        {"readable": "sidecar_readable", "modified_at": "sidecar_at"}
    )
    truths = truths.selectExpr(
        "file_path AS truth_path",
        "modified_at AS truth_at",
        "try_cast(truth AS array<int>) AS truth",
    )
    labels = sidecars.join(
        truths, _null_salted_key("bits_file", "capture_id") == col("truth_path"), "left"
    )
    return with_status(
        signals.join(with_label_checks(labels, catalogue), "capture_id", "left")
    )


def with_label_checks(labels: DataFrame, catalogue: Catalogue) -> DataFrame:
    checks = {
        "scheme_known": catalogue.contains(LABEL),
        "truth_valid": catalogue.accepts(LABEL, "truth"),
    }
    return labels.withColumns(checks)


def with_status(signals: DataFrame) -> DataFrame:
    """Add `status` and `ready_at`. Requires the sidecar, truth and `with_label_checks` columns."""
    status = expr(f"""CASE
        WHEN {BAD_SIGNAL_CONDITION} THEN 'bad_signal'
        WHEN sidecar_readable IS NULL THEN 'no_sidecar'
        WHEN NOT sidecar_readable THEN 'bad_sidecar'
        WHEN scheme_known IS NOT TRUE THEN 'unknown_scheme'
        WHEN truth_path IS NULL THEN 'no_truth'
        WHEN NOT truth_valid THEN 'bad_truth'
        ELSE '{STATUS_OK}'
    END""")
    return signals.withColumns(
        {
            "status": status,
            "ready_at": greatest("modified_at", "sidecar_at", "truth_at"),
        }
    )


def inspect_signals(
    folder: CaptureFolder, catalogue: Catalogue, decode: bool = False
) -> DataFrame:
    """Read a folder's signal, sidecar and truth files and join them with `attach_labels`.

    With `decode`, the Python worker that validates a signal's bytes also replaces them with `decoded` samples, so
    `decode_captures` doesn't need an extra worker alongside that of the downstream step.
    """
    sidecars = read_sidecars(folder.sidecar_files)
    truths = read_truth_symbols(folder.symbol_files)
    signals = list_signals(folder.signal_files)
    if decode:
        decoded = signals.withColumn("decoded", decode_samples("file_bytes")).drop(
            "file_bytes"
        )
        # The join reuses this shuffle. It keeps the two workers in separate tasks even if the labels are broadcast.
        signals = decoded.repartition("capture_id")
    return attach_labels(signals, sidecars, truths, catalogue)


def decode_captures(inspected: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode signals with status `ok`. Other rows are retained without a label, samples or truth."""

    def null_unless_accepted(col_name: str) -> Column:
        return when(col("status") == STATUS_OK, col(col_name))

    if "decoded" in inspected.columns:
        samples = null_unless_accepted("decoded").otherwise(
            expr("struct(array() AS i, array() AS q)")
        )
    else:
        samples = decode_samples(null_unless_accepted("file_bytes"))
    decoded = inspected.withColumns(
        {
            LABEL: null_unless_accepted(LABEL),
            "truth": null_unless_accepted("truth"),
            "decoded": samples,
        }
    )
    captured_at = when(
        col("epoch_ms").between(*TIMESTAMP_RANGE_MS), timestamp_millis("epoch_ms")
    )
    return decoded.select("*", "decoded.*", captured_at.alias("captured_at")).select(
        *CAPTURE_COLUMNS, *extra_cols
    )


def decode_accepted_captures(inspected: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to signals with status `ok` and decode them."""
    return decode_captures(inspected.filter(col("status") == STATUS_OK), *extra_cols)


def audit_folder(folder: CaptureFolder, inspected: DataFrame) -> DataFrame:
    """Return the `kind` and `status` of every file, given the `file_path` and `status` from `inspect_signals`.

    A sidecar is `linked` if a signal shares its stem, and a truth file if a linked sidecar references it; otherwise
    they are `orphan`. Signals and sidecars whose names don't match the folder layout are `ignored`.
    """

    def to_audit_rows(kind: str, files: DataFrame, status: Column) -> DataFrame:
        return files.select(
            lit(kind).alias("kind"), "file_path", status.alias("status")
        )

    def audit_linked_files(
        kind: str, files: DataFrame, expected_paths: DataFrame, unmatched_status: Column
    ) -> DataFrame:
        joined = files.join(
            expected_paths.toDF("file_path").withColumn("status", lit(STATUS_LINKED)),
            "file_path",
            "left",
        )
        return to_audit_rows(kind, joined, coalesce("status", unmatched_status))

    signal_stem = SIGNAL_FILE.stem_of("file_path")
    stems = folder.signal_files.select(signal_stem.alias("capture_id")).dropna()
    linked_sidecars = read_sidecars(folder.sidecar_files).join(
        stems, "capture_id", "left_semi"
    )
    unmatched_sidecar_status = when(
        SIDECAR_FILE.stem_of("file_path").isNull(), STATUS_IGNORED
    ).otherwise(STATUS_ORPHAN)
    audit_dfs = (
        to_audit_rows("signal", inspected, col("status")),
        to_audit_rows(
            "signal",
            folder.signal_files.filter(signal_stem.isNull()),
            lit(STATUS_IGNORED),
        ),
        audit_linked_files(
            "sidecar",
            folder.sidecar_files,
            stems.select(SIDECAR_FILE.path_of("capture_id")),
            unmatched_sidecar_status,
        ),
        audit_linked_files(
            "truth",
            folder.symbol_files,
            linked_sidecars.select("bits_file").distinct(),
            lit(STATUS_ORPHAN),
        ),
    )
    return reduce(DataFrame.union, audit_dfs)


def get_rejected_files(audit: DataFrame) -> DataFrame:
    """Return the invalid, incomplete or orphaned files in an audit, with their status as `reason`."""
    return audit.filter(
        ~col("status").isin(STATUS_OK, STATUS_LINKED, STATUS_IGNORED)
    ).withColumnRenamed("status", "reason")


def parse_capture_names(
    signal_files: DataFrame, sidecar_files: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Parse the scheme, number and timestamp from each signal file name and compare with its sidecar, if readable."""
    stems = signal_files.select(
        "file_path", SIGNAL_FILE.stem_of("file_path").alias("stem")
    )
    parsed = stems.withColumn("parts", parse_capture_key("stem", catalogue.names))
    sidecars = read_sidecars(sidecar_files).select(
        "capture_id", "readable", LABEL, "epoch_ms"
    )
    well_formed = col("parts").isNotNull()
    matches_sidecar = col(LABEL).eqNullSafe(col("parts.scheme")) & col(
        "epoch_ms"
    ).eqNullSafe(col("parts.epoch_ms"))
    return parsed.join(
        sidecars, _null_salted_key("stem", "file_path") == col("capture_id"), "left"
    ).select(
        "file_path",
        well_formed.alias("well_formed"),
        col("parts.scheme").alias("name_scheme"),
        col("parts.number").alias("capture_no"),
        timestamp_millis("parts.epoch_ms").alias("captured_at"),
        when(well_formed, SIDECAR_FILE.path_of("stem")).alias("sidecar_path"),
        when(well_formed & col("readable"), matches_sidecar).alias("matches_sidecar"),
    )


def _null_salted_key(key_col: str, salt_col: str) -> Column:
    """Salt null join keys to avoid skew. File names can't contain NUL, so salted keys never match."""
    return coalesce(key_col, concat(lit("\0"), salt_col))
