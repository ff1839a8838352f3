"""Naming conventions for capture keys, capture files and per-scheme columns."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, struct, unix_millis, when

from iqloom.functions.sql import ColumnLike


class FileNamePattern(NamedTuple):
    """A capture file path of the form `{prefix}{stem}{suffix}`."""

    prefix: str
    suffix: str

    def path_of(self, stem: ColumnLike) -> Column:
        return concat(lit(self.prefix), stem, lit(self.suffix))

    def stem_of(self, path: ColumnLike) -> Column:
        """Extract the non-empty stem, or return null if the path doesn't match. Matching is case-sensitive."""
        stem = regexp_extract(
            path, rf"(?s)\A{re.escape(self.prefix)}(.+){re.escape(self.suffix)}\z", 1
        )
        return when(stem != "", stem)


# Directory layout of a capture folder.
SIGNAL_FILE = FileNamePattern("signals/", ".dat")
SIDECAR_FILE = FileNamePattern("metadata/", ".csv")
TRUTH_FILE = FileNamePattern("metadata/", "_bits.npy")


def build_capture_key(
    scheme: ColumnLike, number: ColumnLike, captured_at: ColumnLike
) -> Column:
    """Build the standard file stem, `{scheme}_{number}_{epoch_ms}`. Return null if any part is null."""
    return concat(scheme, lit("_"), number, lit("_"), unix_millis(captured_at))


def parse_capture_key(stem: ColumnLike, schemes: tuple[str, ...]) -> Column:
    """Parse a standard file stem into a struct of `scheme`, `number` and `epoch_ms`, or null if it doesn't match."""
    pattern = (
        rf"\A({'|'.join(map(re.escape, schemes))})_([0-9]{{1,9}})_([0-9]{{1,13}})\z"
    )
    scheme, number, epoch_ms = (
        regexp_extract(stem, pattern, group) for group in (1, 2, 3)
    )
    parts = struct(
        scheme.alias("scheme"),
        number.try_cast("int").alias("number"),
        epoch_ms.try_cast("bigint").alias("epoch_ms"),
    )
    return when(scheme != "", parts)


def scheme_column_name(prefix: str, scheme: str) -> str:
    """Return a per-scheme column name, such as `ber_16qam`."""
    return f"{prefix}_{''.join(filter(str.isalnum, scheme)).lower()}"
