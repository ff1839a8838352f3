"""Streaming jobs that maintain tables from the vote feed, handling late, duplicate and corrected votes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_divide, when, window

from iqloom.constants import CHUNK_KEY, LABEL, VOTE_COLUMNS
from iqloom.functions.names import scheme_column_name
from iqloom.functions.sql import literal
from iqloom.operators.evaluation import is_correct
from iqloom.operators.link import LINK_METRICS, get_sweep_entry, with_dashboard_metrics
from iqloom.operators.reports import REPORT_COLUMNS, reporter
from iqloom.operators.votes import (
    SELECTION_COLUMN,
    current_votes,
    latest_vote,
    with_majority_vote,
)
from iqloom.sources.inputs import Inputs
from iqloom.streaming.changes import build_chunk_changelog
from iqloom.streaming.job import MicroBatch, Pace, StreamJob
from iqloom.streaming.sweeps import Sweeps


def start_chunk_decisions(
    inputs: Inputs, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Maintain the `decisions` table: each chunk's latest vote, selected scheme and number of vote versions.

    Only chunks with multiple versions can already be in the table, so a batch of first-time votes reads no existing rows.
    """
    votes_df = read_vote_stream(inputs, pace).dropDuplicates(["vote_id"])
    latest_df = votes_df.groupBy(*CHUNK_KEY).agg(
        latest_vote().alias("vote"), count("*").alias("n_versions")
    )
    majority_df = with_majority_vote(latest_df.select("*", "vote.*"))
    decisions_df = majority_df.select(
        *CHUNK_KEY, "vote_id", "voted_at", *VOTE_COLUMNS, SELECTION_COLUMN, "n_versions"
    )

    def upsert_batch(batch: MicroBatch) -> None:
        batch.table("decisions").merge(
            _materialize_batch_results(batch, CHUNK_KEY),
            CHUNK_KEY,
            recurring=col("n_versions") > 1,
        )

    return StreamJob("decisions", decisions_df, output, pace, upsert_batch)


def start_status_board(inputs: Inputs, output: str, pace: Pace = Pace()) -> StreamJob:
    """Maintain the `board` table: each stream's latest chunk and selection count per scheme.

    A corrected vote retracts its previous selection from the counts, so a stream's history is never rescanned.
    """
    catalogue, sign = inputs.catalogue, col("sign")
    count_columns = {scheme_column_name("n", name): name for name in catalogue.names}
    last_aliases = {
        name: f"last_{name}" for name in ("chunk_no", "voted_at", "vote_id")
    } | {SELECTION_COLUMN: "last_scheme"}
    changelog_df = build_chunk_changelog(read_vote_stream(inputs, pace))
    stream_stats_df = changelog_df.groupBy("stream_id").agg(
        F.sum(sign).alias("n_chunks"),
        *(
            F.sum(when(col(SELECTION_COLUMN) == name, sign).otherwise(0)).alias(column)
            for column, name in count_columns.items()
        ),
        F.max(
            struct(
                *(col(source).alias(alias) for source, alias in last_aliases.items())
            )
        ).alias("last"),
    )
    total_throughput = sum(
        col(column) * catalogue.throughput(name)
        for column, name in count_columns.items()
    )
    mean_throughput = try_divide(total_throughput, sum(map(col, count_columns))).alias(
        "mean_throughput"
    )
    board_df = stream_stats_df.select(
        "stream_id", "n_chunks", *count_columns, mean_throughput, "last.*"
    )
    return _sync_aggregation_to_table("board", board_df, ["stream_id"], output, pace)


def start_accuracy_windows(
    inputs: Inputs,
    output: str,
    pace: Pace = Pace(),
    length: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamJob:
    """Maintain the `accuracy` table: per-stream accuracy against the transmission log, in sliding `sent_at` windows."""
    changelog_df = build_chunk_changelog(
        read_vote_stream(inputs, pace),
        inputs.stream("transmissions", pace.source_options),
    )
    labelled_df = changelog_df.filter(inputs.catalogue.contains(LABEL))
    key_columns = ["stream_id", "window_start"]
    totals_df = (
        labelled_df.withColumn(
            "window_start", window("sent_at", length, slide)["start"]
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("sign").alias("n_chunks"),
            F.sum(labelled_df.sign * is_correct(SELECTION_COLUMN).cast("int")).alias(
                "n_correct"
            ),
        )
    )
    return _sync_aggregation_to_table(
        "accuracy",
        totals_df.withColumn("accuracy", expr("n_correct / n_chunks")),
        key_columns,
        output,
        pace,
    )


def start_metric_history(inputs: Inputs, output: str, pace: Pace = Pace()) -> StreamJob:
    """Maintain the `history` table: time, error rates, throughput and scheme index per chunk with a selected scheme.

    Samples and the transmission log are read as a snapshot when the job starts.
    """
    sweeps = Sweeps.publish(inputs, f"{output}/sweeps")

    def upsert_batch(batch: MicroBatch) -> None:
        votes_df = _materialize_batch_results(batch, CHUNK_KEY)
        joined_df = votes_df.join(sweeps.around(votes_df), list(CHUNK_KEY), "left")
        history_df = with_dashboard_metrics(joined_df, inputs.catalogue).select(
            *CHUNK_KEY, "time_s", *LINK_METRICS, "scheme_idx"
        )
        batch.table("history").merge(
            batch.keep(history_df), CHUNK_KEY, remove=col("scheme_idx").isNull()
        )

    return StreamJob(
        "history",
        current_votes(read_vote_stream(inputs, pace)),
        output,
        pace,
        upsert_batch,
    )


def start_vote_reports(inputs: Inputs, output: str, pace: Pace = Pace()) -> StreamJob:
    """Maintain the `reports` table: one row per vote that selects a scheme for an uploaded chunk, even if superseded.

    Samples and the transmission log are read as a snapshot when the job starts.
    """
    catalogue = inputs.catalogue
    with_report = reporter(inputs.catalogue, "voted_at")
    sweeps = Sweeps.publish(inputs, f"{output}/sweeps")

    def append_batch(batch: MicroBatch) -> None:
        votes_df = batch.keep(
            with_majority_vote(batch.rows).filter(catalogue.contains(SELECTION_COLUMN))
        )
        reports_df = with_report(
            votes_df.join(sweeps.around(votes_df), list(CHUNK_KEY))
        ).select(
            "vote_id",
            *CHUNK_KEY,
            *REPORT_COLUMNS,
            LABEL,
            "snr_db",
            *VOTE_COLUMNS,
            SELECTION_COLUMN,
            *(
                get_sweep_entry(literal(name))["ber"].alias(
                    scheme_column_name("ber", name)
                )
                for name in catalogue.names
            ),
            *(
                get_sweep_entry()[metric].alias(f"selected_{metric}")
                for metric in LINK_METRICS
            ),
        )
        batch.table("reports").append(reports_df)

    return StreamJob(
        "reports",
        read_vote_stream(inputs, pace).dropDuplicates(["vote_id"]),
        output,
        pace,
        append_batch,
    )


def read_vote_stream(inputs: Inputs, pace: Pace) -> DataFrame:
    return inputs.stream("chunk_votes", pace.source_options)


def _sync_aggregation_to_table(
    table_name: str,
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    output: str,
    pace: Pace,
) -> StreamJob:
    """Start a job that upserts the results of a streaming aggregation into a table."""

    def upsert_batch(batch: MicroBatch) -> None:
        batch.table(table_name).merge(
            _materialize_batch_results(batch, key_columns), key_columns
        )

    return StreamJob(table_name, aggregated_df, output, pace, upsert_batch)


def _materialize_batch_results(
    batch: MicroBatch, key_columns: Sequence[str]
) -> DataFrame:
    """Repartition and cache the batch. Spark can't directly cache a batch left sorted by its aggregation."""
    return batch.keep(batch.rows.repartition(*key_columns))
