"""Majority voting across label columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def majority(votes: Sequence[str]) -> Column:
    """Return the most frequent non-null vote, breaking ties by the smallest label in UTF-8 byte order."""
    candidates = ", ".join(
        f"struct(-({_vote_count_sql(vote, votes)}) AS behind, {vote} AS label)"
        for vote in votes
    )
    return expr(f"array_min(array({candidates})).label")


def count_votes_for(label: str, votes: Sequence[str]) -> Column:
    """Count the votes equal to the label. Returns 0 for a null label."""
    return expr(_vote_count_sql(label, votes))


def count_non_null_votes(votes: Sequence[str]) -> Column:
    """Count the non-null votes."""
    return expr(" + ".join(f"int({vote} IS NOT NULL)" for vote in votes))


def _vote_count_sql(label: str, votes: Sequence[str]) -> str:
    return " + ".join(f"if({vote} = {label}, 1, 0)" for vote in votes)
