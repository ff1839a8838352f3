"""Streaming ingestion of captures, whose signal, sidecar and symbol files can arrive in any order with any delay."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from iqloom.catalogue import Catalogue
from iqloom.constants import LABEL
from iqloom.operators.audit import (
    STATUS_OK,
    BAD_SIGNAL_CONDITION,
    INCOMPLETE_STATUSES,
    decode_accepted_captures,
    with_label_checks,
    with_status,
)
from iqloom.operators.joins import salted_join
from iqloom.sources.capture_files import (
    CaptureFolder,
    list_signals,
    read_sidecars,
    read_truth_symbols,
)
from iqloom.sources.inputs import Inputs
from iqloom.streaming.job import MicroBatch, Pace, StreamJob

# The fields that each kind of file contributes to a capture. They are buffered in state as JSON, with the signal bytes.
_FIELDS_BY_FILE_KIND = {
    "signal": "file_path string, modified_at timestamp, n_samples int, n_nonfinite int",
    "sidecar": f"sidecar_readable boolean, {LABEL} string, snr_db double, epoch_ms bigint, sidecar_at timestamp",
    "symbols": "truth_path string, truth_at timestamp, truth array<int>",
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_STATE_COLUMNS = {
    **dict.fromkeys(_FIELDS_BY_FILE_KIND, "string"),
    "file_bytes": "binary",
    "decisive": "boolean",
}


def start_folder_watch(inputs: Inputs, output: str, pace: Pace = Pace()) -> StreamJob:
    """Start a job that appends complete, valid captures to `captures` and invalid ones to `quarantine`.

    A signal that is missing its sidecar or truth file is listed in `waiting`. Its bytes stay in state only until its
    status is final. Truth files are small and are all retained, as any later sidecar may reference them.
    """
    is_incomplete = col("status").isin(*INCOMPLETE_STATUSES)
    copy_folders = {
        name: f"{output}/overlooked/{name}" for name in CaptureFolder._fields
    }

    def refresh_skipped_files() -> None:
        for name, folder in copy_folders.items():
            inputs.look_again(name, folder)

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = batch.rows.withColumns(
            {
                name: from_json(name, schema, _JSON_OPTIONS)
                for name, schema in _FIELDS_BY_FILE_KIND.items()
            }
        )
        flattened_df = parsed_df.select(
            "capture_id", "file_bytes", *(f"{name}.*" for name in _FIELDS_BY_FILE_KIND)
        )
        audited_df = batch.keep(
            with_status(with_label_checks(flattened_df, inputs.catalogue))
        )
        batch.table("captures").append(decode_accepted_captures(audited_df, "ready_at"))
        rejected_df = audited_df.where(~is_incomplete & (col("status") != STATUS_OK))
        batch.table("quarantine").append(
            rejected_df.select("file_path", col("status").alias("reason"))
        )
        batch.table("waiting").merge(
            audited_df.select("capture_id", "file_path", "status"),
            ["capture_id"],
            ~is_incomplete,
        )

    state_schema = ", ".join(map(" ".join, _STATE_COLUMNS.items()))
    file_streams = (
        inputs.watch(name, pace.source_options, folder)
        for name, folder in copy_folders.items()
    )
    files_by_capture = _stream_capture_files(
        CaptureFolder(*file_streams), inputs.catalogue
    ).groupBy("capture_id")
    stream_df = files_by_capture.applyInPandasWithState(
        _buffer_until_status_final,
        f"capture_id string, {state_schema}",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return StreamJob(
        "folder",
        stream_df,
        output,
        pace,
        process_batch,
        mode="append",
        upkeep=refresh_skipped_files,
    )


def _stream_capture_files(folder: CaptureFolder, catalogue: Catalogue) -> DataFrame:
    """Return one row per (file, capture) pair. After a `decisive` row, no sidecar or truth file changes the status."""

    def to_file_events(
        files_df: DataFrame, file_kind: str, is_decisive: Column, *extra_columns: str
    ) -> DataFrame:
        payload = struct(
            *(field.split()[0] for field in _FIELDS_BY_FILE_KIND[file_kind].split(", "))
        )
        return files_df.select(
            "capture_id",
            to_json(payload, _JSON_OPTIONS).alias(file_kind),
            is_decisive.alias("decisive"),
            *extra_columns,
        )

    signals_df = list_signals(folder.signal_files)
    sidecars_df = read_sidecars(folder.sidecar_files)
    sidecars_df = sidecars_df.withColumnsRenamed(
        {"readable": "sidecar_readable", "modified_at": "sidecar_at"}
    )
    truth_df = read_truth_symbols(folder.symbol_files).selectExpr(
        "file_path AS truth_path",
        "modified_at AS truth_at",
        "try_cast(truth AS array<int>) AS truth",
    )
    truth_refs_df = sidecars_df.select(
        "capture_id", col("bits_file").alias("truth_path")
    )
    matched_truth_df = salted_join(
        truth_refs_df, truth_df, "truth_path", spread_by="capture_id"
    )
    return (
        to_file_events(signals_df, "signal", expr(BAD_SIGNAL_CONDITION), "file_bytes")
        .unionByName(
            to_file_events(
                sidecars_df, "sidecar", ~catalogue.contains(LABEL).eqNullSafe(True)
            ),
            True,
        )
        .unionByName(to_file_events(matched_truth_df, "symbols", lit(True)), True)
    )


def _buffer_until_status_final(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    buffered = (
        dict(zip(_STATE_COLUMNS, state.get))
        if state.exists
        else dict.fromkeys(_STATE_COLUMNS)
    )
    for pdf in batches:
        for name in _STATE_COLUMNS:
            buffered[name] = next(
                (value for value in pdf[name].tolist() if value and pd.notna(value)),
                buffered[name],
            )
    if buffered["signal"] and buffered["decisive"]:
        state.remove()
    else:
        state.update(tuple(buffered.values()))
    if buffered["signal"]:
        yield pd.DataFrame([{"capture_id": key[0], **buffered}])
