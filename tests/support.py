"""Test helpers for building input tables and comparing results."""

import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from iqloom.catalogue import Catalogue
from iqloom.constants import FEATURE_TABLE_COLUMNS, LABEL, VOTE_COLUMNS

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_FLOAT = pa.float32()
_TIME = pa.timestamp("us", "UTC")
_POINT = pa.struct({"point_idx": _INT, "i": _DOUBLE, "q": _DOUBLE, "symbol": _INT})
_FILE_COLUMNS = {"file_path": _TEXT, "modified_at": _TIME}
_CHUNK_KEY_COLUMNS = {"stream_id": _LONG, "chunk_no": _LONG}
_TRANSMISSION_COLUMNS = {LABEL: _TEXT, "snr_db": _DOUBLE}
_ARRAY_COLUMNS = {"i": pa.list_(_FLOAT), "q": pa.list_(_FLOAT), "truth": pa.list_(_INT)}
_RECEIVER_COLUMNS = {
    "taps": pa.list_(_DOUBLE),
    "sample_offset": _INT,
    "differential": pa.bool_(),
}
_SAMPLE_COLUMNS = {"ts": _TIME, "received_at": _TIME, "i": _FLOAT, "q": _FLOAT}

TABLE_COLUMNS = {
    "schemes": {
        "scheme": _TEXT,
        "scheme_idx": _INT,
        "bits_per_symbol": _INT,
        "points": pa.list_(_POINT),
    },
    "signal_files": {**_FILE_COLUMNS, "file_bytes": pa.binary()},
    "sidecar_files": {**_FILE_COLUMNS, "file_text": _TEXT},
    "symbol_files": {**_FILE_COLUMNS, "file_bytes": pa.binary()},
    "captures": {
        "capture_id": _TEXT,
        "captured_at": _TIME,
        **_TRANSMISSION_COLUMNS,
        **_ARRAY_COLUMNS,
    },
    "shaped_captures": {
        "recording_id": _LONG,
        **_TRANSMISSION_COLUMNS,
        **_RECEIVER_COLUMNS,
        **_ARRAY_COLUMNS,
    },
    "stream_samples": {"stream_id": _LONG, "sample_idx": _LONG, **_SAMPLE_COLUMNS},
    "transmissions": {
        **_CHUNK_KEY_COLUMNS,
        "sent_at": _TIME,
        **_TRANSMISSION_COLUMNS,
        "truth": pa.list_(_INT),
    },
    "chunk_votes": {
        "vote_id": _LONG,
        **_CHUNK_KEY_COLUMNS,
        "voted_at": _TIME,
        **dict.fromkeys(VOTE_COLUMNS, _TEXT),
    },
    "feature_rows": {
        "row_id": _LONG,
        **dict.fromkeys(FEATURE_TABLE_COLUMNS, _DOUBLE),
        LABEL: _TEXT,
    },
    "feature_lines": {"file_path": _TEXT, "line_no": _LONG, "line_text": _TEXT},
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), path
    )


def write_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def modulate(scheme: str, symbols) -> np.ndarray:
    """Modulate symbols into noiseless IQ samples using rectangular pulses at four samples per symbol."""
    constellation = Catalogue.standard()[scheme]
    return np.repeat(
        constellation.points[np.argsort(constellation.symbols)][
            np.asarray(symbols, int)
        ],
        4,
    )


def shape_pulses(
    scheme: str, symbols, taps, offset: int = 0, differential: bool = False
) -> np.ndarray:
    """Modulate symbols into noiseless IQ samples, pulse-shaped by `taps` and delayed by `offset` samples."""
    constellation = Catalogue.standard()[scheme]
    point_indices = np.argsort(constellation.symbols)[np.asarray(symbols, int)]
    points = constellation.points[
        (
            point_indices.cumsum() % len(constellation.points)
            if differential
            else point_indices
        )
    ]
    return np.concatenate(
        [np.zeros(offset), np.convolve(np.kron(points, [4, 0, 0, 0]), taps)]
    )


def noise(rng: np.random.Generator, size: int, snr_db: float) -> np.ndarray:
    return (
        (rng.normal(size=size) + 1j * rng.normal(size=size))
        * 10 ** (-snr_db / 20)
        / np.sqrt(2)
    )


def npy_bytes(values, dtype: str = "<i8") -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, np.array(values, dtype))
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_all_parquet_files(folder: str) -> pa.Table:
    """Recursively read all Parquet files in a folder, including hidden ones, as an external reader would."""
    return duckdb.read_parquet(
        [str(path) for path in Path(folder).rglob("*.parquet")]
    ).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert tables are equal, ignoring row order. Rows are aligned by sorting on non-float scalars, then floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for row_idx, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(actual_value, expected_value, tolerance), (
                name,
                actual_value,
                expected_value,
                actual.select(exact_cols).slice(row_idx, 1).to_pylist(),
            )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isnan(actual)
            and math.isnan(expected)
            or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
        )
    return type(actual) is type(expected) and actual == expected
