"""Convert streams of corrections into changelogs with retractions, for incremental aggregation."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from iqloom.constants import CHUNK_KEY, LABEL
from iqloom.operators.votes import SELECTION_COLUMN, with_majority_vote

# Group 2^7 consecutive chunks of a stream per state key, to keep both the state size and the number of calls small.
CHUNK_GROUP_BITS = 7

_STATE_SCHEMA = (
    "votes array<struct<chunk_no: bigint, at: bigint, vote_id: bigint, label: string>>,"
    " log array<struct<chunk_no: bigint, at: bigint, label: string>>"
)
_CHANGELOG_COLUMNS = {
    **dict.fromkeys(("stream_id", "chunk_no", "sign", "voted_at", "vote_id"), "bigint"),
    SELECTION_COLUMN: "string",
    "sent_at": "bigint",
    LABEL: "string",
}


def build_chunk_changelog(
    votes_df: DataFrame, transmissions_df: DataFrame | None = None
) -> DataFrame:
    """Return a changelog of voted chunks, where `sign` is 1 for a new row and -1 for the retracted previous row.

    Each row has the latest vote's `voted_at`, `vote_id` and selection, and the transmission's `sent_at` and label.
    Until the transmission row arrives, the label is null and `sent_at` is a placeholder.
    """
    events_df = with_majority_vote(votes_df).selectExpr(
        *CHUNK_KEY,
        "true AS is_vote",
        "unix_micros(voted_at) AS at",
        "vote_id",
        f"{SELECTION_COLUMN} AS label",
    )
    if transmissions_df is not None:
        events_df = events_df.union(
            transmissions_df.selectExpr(
                *CHUNK_KEY, "false", "unix_micros(sent_at)", "0L", LABEL
            )
        )
    grouped_events = events_df.withColumn(
        "run", shiftright("chunk_no", CHUNK_GROUP_BITS)
    ).groupBy("stream_id", "run")
    output_schema = ", ".join(map(" ".join, _CHANGELOG_COLUMNS.items()))
    changelog_df = grouped_events.applyInPandasWithState(
        _update_chunk_state,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changelog_df.withColumns(
        {name: timestamp_micros(name) for name in ("voted_at", "sent_at")}
    )


def _update_chunk_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    votes, transmissions = (
        {row[0]: tuple(row[1:]) for row in rows}
        for rows in (state.get if state.exists else ((), ()))
    )

    def snapshot_voted_chunks() -> set[tuple]:
        return {
            (chunk_no, *vote, *transmissions.get(chunk_no, (0, None)))
            for chunk_no, vote in votes.items()
        }

    prev_rows = snapshot_voted_chunks()
    for pdf in batches:
        columns = (
            pdf[name].tolist()
            for name in ("chunk_no", "is_vote", "at", "vote_id", "label")
        )
        for chunk_no, is_vote, event_time, vote_id, label in zip(*columns):
            label = label if isinstance(label, str) else None
            if not is_vote:
                transmissions[chunk_no] = event_time, label
            elif chunk_no not in votes or (event_time, vote_id) > votes[chunk_no][:2]:
                votes[chunk_no] = event_time, vote_id, label
    state.update(
        tuple(
            [(chunk_no, *row) for chunk_no, row in rows.items()]
            for rows in (votes, transmissions)
        )
    )
    if changed_rows := prev_rows ^ snapshot_voted_chunks():
        rows = [
            (key[0], row[0], -1 if row in prev_rows else 1, *row[1:])
            for row in changed_rows
        ]
        yield pd.DataFrame(rows, columns=list(_CHANGELOG_COLUMNS))
