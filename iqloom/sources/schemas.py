"""Explicit schemas for all input tables. Schema inference is never used."""

from iqloom.constants import FEATURE_TABLE_COLUMNS, LABEL

FEATURE_TABLE_SCHEMA = ", ".join(
    f"{name} {'string' if name == LABEL else 'double'}"
    for name in FEATURE_TABLE_COLUMNS
)

INPUT_SCHEMAS = {
    "schemes": (
        "scheme string, scheme_idx int, bits_per_symbol int,"
        " points array<struct<point_idx:int, i:double, q:double, symbol:int>>"
    ),
    "signal_files": "file_path string, modified_at timestamp, file_bytes binary",
    "sidecar_files": "file_path string, modified_at timestamp, file_text string",
    "symbol_files": "file_path string, modified_at timestamp, file_bytes binary",
    "captures": (
        "capture_id string, captured_at timestamp, modulation_type string, snr_db double,"
        " i array<float>, q array<float>, truth array<int>"
    ),
    "shaped_captures": (
        "recording_id bigint, modulation_type string, snr_db double, taps array<double>, sample_offset int,"
        " differential boolean, i array<float>, q array<float>, truth array<int>"
    ),
    "stream_samples": "stream_id bigint, sample_idx bigint, ts timestamp, received_at timestamp, i float, q float",
    "transmissions": (
        "stream_id bigint, chunk_no bigint, sent_at timestamp, modulation_type string, snr_db double, truth array<int>"
    ),
    "chunk_votes": (
        "vote_id bigint, stream_id bigint, chunk_no bigint, voted_at timestamp,"
        " rf_pred string, gb_pred string, svm_pred string"
    ),
    "feature_rows": f"row_id bigint, {FEATURE_TABLE_SCHEMA}",
    "feature_lines": "file_path string, line_no bigint, line_text string",
}
