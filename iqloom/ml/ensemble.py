"""The voting ensemble."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from iqloom.functions.voting import majority
from iqloom.ml.dataset import laid_out
from iqloom.ml.learners import DEFAULT_LEARNERS, Learner, EnsembleMember
from iqloom.ml.parallel import run_concurrently

PREDICTION_COLUMN = "predicted_modulation"


class ProfileMismatchError(ValueError):
    """Raised when the feature profile being scored differs from the one used for training."""


@dataclass(frozen=True)
class Ensemble:
    """Fitted ensemble members and the feature profile they were trained on."""

    members: list[EnsembleMember]
    profile: str
    any_profile: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key: Sequence[str],
        profile: str,
        learners: Sequence[Learner] = DEFAULT_LEARNERS,
    ) -> Ensemble:
        """Fit all learners concurrently on trainable rows, using only the nine inputs and the label."""
        with laid_out(train_df, key) as partitioned_df:
            return cls(fit_members(partitioned_df, learners), profile)

    @property
    def has_learnt(self) -> bool:
        """Whether the training set had any rows. If not, every prediction is null."""
        return any(member.labels for member in self.members)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from each member's name to its prediction column."""
        return {member.name: member.column for member in self.members}

    def for_any_profile(self) -> Ensemble:
        """Return a copy of this ensemble with the feature profile check disabled."""
        return replace(self, any_profile=True)

    def require_profile(self, profile: str) -> None:
        """Validate the feature profile. Both profiles share column names, so nothing else catches a mismatch."""
        if profile != self.profile and not self.any_profile:
            raise ProfileMismatchError(
                f"models trained on {self.profile!r} features can't score {profile!r} features"
            )

    def score(
        self, df: DataFrame, profile: str, output_col: str = PREDICTION_COLUMN
    ) -> DataFrame:
        """Add each member's prediction and the majority vote to a DataFrame with features of the given profile.

        All predictions are null where an input isn't finite. This is a projection, so it also works on streams.
        """
        self.require_profile(profile)
        return with_votes(df, self.members).withColumn(
            output_col, majority(list(self.columns.values()))
        )


def fit_members(df: DataFrame, learners: Sequence[Learner]) -> list[EnsembleMember]:
    return run_concurrently(
        df.sparkSession, (partial(learner.fit, df) for learner in learners)
    )


def with_votes(df: DataFrame, members: Sequence[EnsembleMember]) -> DataFrame:
    """Add each member's prediction column, replacing any existing column of the same name."""
    df = df.drop(*(member.column for member in members))
    for member in members:
        df = member.vote(df)
    return df
