"""Readers for a capture folder: signal files, single-row CSV sidecars and NPY files of transmitted symbols."""

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    split,
    when,
)

from iqloom.constants import LABEL
from iqloom.functions.arrow import array_udf
from iqloom.functions.names import SIDECAR_FILE, SIGNAL_FILE
from iqloom.functions.sql import ColumnLike
from iqloom.functions.text import (
    ANY_FIELD_PATTERN,
    parse_csv_fields,
    parse_decimal,
    parse_integer,
)
from iqloom.session import limit_arrow_batch_size

# Signal files have no header and contain interleaved little-endian 32-bit floats, I then Q.
SAMPLE_DTYPE = "<c8"
SAMPLE_BYTES = 8

# Column names in the sidecar CSV header.
SIDECAR_FIELDS = (
    "signal_type",
    "snr_db",
    "samples",
    "timestamp",
    "file_path",
    "bits_file",
)

# NPY 1.0 layout: magic bytes, a 16-bit header length, then a header with the dtype and shape.
NPY_MAGIC = b"\x93NUMPY\x01\x00"
NPY_INTEGER_DTYPE_PATTERN = re.compile(
    rb"""['"]descr['"]\s*:\s*['"](<i8|<i4|\|u1)['"]"""
)
NPY_VECTOR_SHAPE_PATTERN = re.compile(
    rb"""['"]shape['"]\s*:\s*\(\s*([0-9]{1,18})\s*,\s*\)"""
)

# Subfolder and glob pattern for each table's files within a capture folder.
FILE_LOCATIONS = {
    "signal_files": ("signals", "*"),
    "sidecar_files": ("metadata", "*.csv"),
    "symbol_files": ("metadata", "*.npy"),
}

# Only audits report unexpected files. Streaming reads ignore them, which also skips uploads with a temporary extension.
WATCHED_LOCATIONS = FILE_LOCATIONS | {"signal_files": ("signals", "*.dat")}


class CaptureFolder(NamedTuple):
    """A capture folder as three tables with one row per file: `file_path`, `modified_at` and the file content."""

    signal_files: DataFrame
    sidecar_files: DataFrame
    symbol_files: DataFrame


def to_file_table(files_df: DataFrame, table: str) -> DataFrame:
    """Build one of the three file tables from the `name`, `modified_at` and `content` of the files in its subfolder."""
    file_text = make_valid_utf8(col("content").cast("string")).alias("file_text")
    return files_df.select(
        concat(lit(f"{FILE_LOCATIONS[table][0]}/"), "name").alias("file_path"),
        "modified_at",
        file_text if table == "sidecar_files" else col("content").alias("file_bytes"),
    )


def list_signals(signal_files: DataFrame) -> DataFrame:
    """Return the undecoded `.dat` files with `capture_id`, `n_samples`, `spare_bytes` and `n_nonfinite` added."""

    @array_udf("int")
    def count_nonfinite(content):
        return np.count_nonzero(~np.isfinite(_parse_samples(content)))

    n_bytes = "coalesce(octet_length(file_bytes), 0)"
    files_df = limit_arrow_batch_size(signal_files).withColumn(
        "capture_id", SIGNAL_FILE.stem_of("file_path")
    )
    return files_df.filter(col("capture_id").isNotNull()).withColumns(
        {
            "n_samples": expr(f"int({n_bytes} div {SAMPLE_BYTES})"),
            "spare_bytes": expr(f"{n_bytes} % {SAMPLE_BYTES}"),
            "n_nonfinite": count_nonfinite("file_bytes"),
        }
    )


def decode_samples(file_bytes: ColumnLike) -> Column:
    """Decode a signal file's complete samples, unmodified, into a struct of `i` and `q`. Null is treated as empty."""

    @array_udf("struct<i:array<float>, q:array<float>>")
    def split_components(content):
        samples = _parse_samples(content)
        return samples.real.copy(), samples.imag.copy()

    return split_components(file_bytes)


def read_iq_files(signal_files: DataFrame) -> DataFrame:
    """Return one row of samples per `.dat` file, with counts that show whether it is truncated or corrupt."""
    decoded_df = list_signals(signal_files).withColumn(
        "samples", decode_samples("file_bytes")
    )
    return decoded_df.select(
        "capture_id", "n_samples", "spare_bytes", "n_nonfinite", "samples.*"
    )


def read_sidecars(sidecar_files: DataFrame) -> DataFrame:
    """Parse the first data row of each sidecar.

    A sidecar is `readable` if it has the exact expected header followed by a line of six fields; otherwise its
    fields are null. Numeric fields that fail to parse are also null.
    """
    lines = split("file_text", r"\r?\n", 3)
    data_row = when(get(lines, 0) == ",".join(SIDECAR_FIELDS), get(lines, 1))
    return (
        sidecar_files.select(
            SIDECAR_FILE.stem_of("file_path").alias("capture_id"),
            "modified_at",
            data_row.alias("row"),
        )
        .filter(col("capture_id").isNotNull())
        .withColumn(
            "fields",
            parse_csv_fields(
                "row", SIDECAR_FIELDS, [ANY_FIELD_PATTERN] * len(SIDECAR_FIELDS)
            ),
        )
        .select(
            "capture_id",
            col("fields").isNotNull().alias("readable"),
            col("fields.signal_type").alias(LABEL),
            parse_decimal("fields.snr_db").alias("snr_db"),
            parse_integer("fields.samples", "int").alias("samples"),
            parse_integer("fields.timestamp", "bigint").alias("epoch_ms"),
            col("fields.file_path").alias("signal_path"),
            "fields.bits_file",
            "modified_at",
        )
    )


def read_truth_symbols(symbol_files: DataFrame) -> DataFrame:
    """Parse each file that is a complete NPY integer vector, and mark all others as not `readable`.

    The header is parsed with regular expressions. File contents are never evaluated or unpickled.
    """
    decoded_df = limit_arrow_batch_size(symbol_files).withColumn(
        "truth", array_udf("array<bigint>")(_parse_npy_vector)("file_bytes")
    )
    return decoded_df.select(
        "file_path",
        col("truth").isNotNull().alias("readable"),
        array_size("truth").alias("n_symbols"),
        "truth",
        "modified_at",
    )


def _parse_samples(content: bytes | None) -> np.ndarray:
    content = content or b""
    return np.frombuffer(content, SAMPLE_DTYPE, len(content) // SAMPLE_BYTES)


def _parse_npy_vector(content: bytes | None) -> np.ndarray | None:
    if content is None or not content.startswith(NPY_MAGIC):
        return None
    header_start = len(NPY_MAGIC) + 2
    data_start = header_start + int.from_bytes(
        content[len(NPY_MAGIC) : header_start], "little"
    )
    header = content[header_start:data_start]
    dtype_match = NPY_INTEGER_DTYPE_PATTERN.search(header)
    shape_match = NPY_VECTOR_SHAPE_PATTERN.search(header)
    if not dtype_match or not shape_match:
        return None
    dtype = np.dtype(dtype_match[1].decode())
    count = int(shape_match[1])
    if len(content) < data_start + count * dtype.itemsize:
        return None
    return np.frombuffer(content, dtype, count, data_start).astype(np.int64)
