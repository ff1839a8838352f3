"""Queries on the predictions (votes) of the models deployed on the receivers."""

from pyspark.sql import DataFrame, SparkSession

from iqloom.constants import MODEL_COLUMNS
from iqloom.operators import evaluation, votes
from iqloom.operators.votes import SELECTION_COLUMN
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import new_run_folder
from iqloom.streaming.votes import (
    start_accuracy_windows,
    start_chunk_decisions,
    start_status_board,
)

MODELS_AND_VOTE = {**MODEL_COLUMNS, "MajorityVote": SELECTION_COLUMN}


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Select each chunk's scheme by majority vote over the latest predictions of the three models."""
    return votes.majority_vote(Inputs(spark, folder).read("chunk_votes"))


def scheme_dwell_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group each stream's consecutive chunks with the same scheme into runs, to show when and how often it switches."""
    inputs = Inputs(spark, folder)
    return votes.find_dwell_runs(inputs.read("chunk_votes"), inputs.catalogue)


def vote_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accuracy of each deployed model and of the majority vote against the transmitted scheme."""
    return evaluation.model_accuracy(
        _load_labelled_votes(Inputs(spark, folder)), MODELS_AND_VOTE, "n_chunks"
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the majority vote's precision, recall, F1 and support per scheme, plus accuracy and averages."""
    inputs = Inputs(spark, folder)
    return evaluation.classification_report(
        _load_labelled_votes(inputs), SELECTION_COLUMN, inputs.catalogue.names
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of each deployed model and of the majority vote."""
    inputs = Inputs(spark, folder)
    return evaluation.confusion_matrix(
        _load_labelled_votes(inputs),
        MODELS_AND_VOTE,
        inputs.catalogue.names,
        "n_chunks",
    )


def accuracy_by_snr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute majority vote accuracy per true scheme and 5 dB band of true SNR."""
    return evaluation.accuracy_by_snr(
        _load_labelled_votes(Inputs(spark, folder)), SELECTION_COLUMN, "n_chunks"
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count agreements and shared errors for each pair of deployed models, to show whether voting helps."""
    return evaluation.model_agreement(
        _load_labelled_votes(Inputs(spark, folder)), MODEL_COLUMNS, "n_chunks"
    )


def upsert_chunk_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one decision per chunk from a stream with late, duplicate or corrected votes, and return the table."""
    job = start_chunk_decisions(
        Inputs(spark, folder), new_run_folder(spark, "decisions")
    ).wait()
    return job.table("decisions").read()


def stream_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return one live dashboard row per stream, with its latest chunk and selection counts per scheme."""
    job = start_status_board(
        Inputs(spark, folder), new_run_folder(spark, "board")
    ).wait()
    return job.table("board").read().drop("last_vote_id")


def live_accuracy_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stream's accuracy over five-minute sliding windows from the vote and transmission feeds."""
    job = start_accuracy_windows(
        Inputs(spark, folder), new_run_folder(spark, "accuracy")
    ).wait()
    return job.table("accuracy").read()


def _load_labelled_votes(inputs: Inputs) -> DataFrame:
    return votes.get_labelled_votes(
        inputs.read("chunk_votes"), inputs.read("transmissions"), inputs.catalogue
    )
