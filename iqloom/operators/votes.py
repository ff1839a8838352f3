"""Operators on logged model votes: latest vote per chunk, majority selection, and selection runs over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct

from iqloom.catalogue import Catalogue
from iqloom.constants import CHUNK_KEY, CHUNK_SECONDS, LABEL, VOTE_COLUMNS
from iqloom.functions.voting import majority, count_non_null_votes, count_votes_for
from iqloom.operators.chunks import deduplicate_transmissions
from iqloom.operators.ordering import with_lag

SELECTION_COLUMN = "selected_scheme"


def latest_vote() -> Column:
    """Return an aggregate that picks the latest vote row by `voted_at` as a struct. The highest `vote_id` wins ties."""
    return F.max(struct("voted_at", "vote_id", *VOTE_COLUMNS))


def with_majority_vote(votes: DataFrame) -> DataFrame:
    """Add `selected_scheme`, the majority value of the vote columns. It is not validated against the catalogue."""
    return votes.withColumn(SELECTION_COLUMN, majority(VOTE_COLUMNS))


def current_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote row for each chunk, with its selected scheme."""
    latest_df = votes.groupBy(*CHUNK_KEY).agg(latest_vote().alias("vote"))
    return with_majority_vote(latest_df.select(*CHUNK_KEY, "vote.*"))


def get_selected_schemes(votes: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the latest vote rows whose selection exactly matches a scheme in the catalogue."""
    return current_votes(votes).filter(catalogue.contains(SELECTION_COLUMN))


def majority_vote(votes: DataFrame) -> DataFrame:
    """Return each chunk's selected scheme, the number of votes cast and the number that agree with the selection."""
    return current_votes(votes).select(
        *CHUNK_KEY,
        "vote_id",
        SELECTION_COLUMN,
        count_non_null_votes(VOTE_COLUMNS).alias("n_votes"),
        count_votes_for(SELECTION_COLUMN, VOTE_COLUMNS).alias("n_agree"),
    )


def get_labelled_votes(
    votes: DataFrame, transmissions: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Join the latest votes to the transmission log, keeping only chunks whose true scheme is known."""
    labelled_df = deduplicate_transmissions(
        transmissions.filter(catalogue.contains(LABEL))
    )
    return current_votes(votes).join(labelled_df, list(CHUNK_KEY))


def find_dwell_runs(votes: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Find the maximal runs of consecutive chunks in which a stream selects the same scheme (gaps and islands).

    Each chunk emits its scheme at both its start and end boundaries. A run lies between two consecutive
    boundaries where the scheme changes, so only those change points need to be sorted.
    """
    scheme = col(SELECTION_COLUMN)
    null_scheme = lit(None).cast("string")
    boundaries = stack(
        lit(2),
        col("chunk_no"),
        null_scheme,
        scheme,
        col("chunk_no") + 1,
        scheme,
        null_scheme,
    )
    change_points_df = (
        get_selected_schemes(votes, catalogue)
        .select("stream_id", boundaries.alias("border", "before", "after"))
        .groupBy("stream_id", "border")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter(~col("before").eqNullSafe(col("after")))
        .drop("after")
    )
    return (
        with_lag(change_points_df, ["stream_id"], "border", ["border", "before"])
        .filter(col("before").isNotNull())
        .select(
            "stream_id",
            col("previous.border").alias("first_chunk_no"),
            (col("border") - 1).alias("last_chunk_no"),
            col("before").alias("scheme"),
            ((col("border") - col("previous.border")) * CHUNK_SECONDS).alias(
                "duration_s"
            ),
            col("previous.before").alias("switched_from"),
        )
    )
