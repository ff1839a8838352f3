"""Link quality queries and reports for stream chunks."""

from pyspark.sql import DataFrame, SparkSession

from iqloom.constants import CHUNK_KEY, LABEL
from iqloom.operators import link, reports
from iqloom.operators.votes import SELECTION_COLUMN
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import new_run_folder
from iqloom.streaming.monitor import start_verifier
from iqloom.streaming.votes import start_metric_history, start_vote_reports


def scheme_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nominal throughput, air time and data volume per stream and transmitted scheme."""
    inputs = Inputs(spark, folder)
    return link.scheme_throughput(inputs.read("transmissions"), inputs.catalogue)


def sweep_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error rates and throughput for every chunk under each scheme, tolerating missing samples."""
    return link.explode_sweep(_load_swept_chunks(Inputs(spark, folder)), *CHUNK_KEY)


def verify_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error rates and throughput for each uploaded chunk under the scheme selected by majority vote."""
    return (
        _load_verified_chunks(Inputs(spark, folder))
        .select(*CHUNK_KEY, SELECTION_COLUMN, "selected.*")
        .drop("scheme")
    )


def better_scheme_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks where another scheme has a lower bit error rate than the selected one."""
    return link.find_better_schemes(_load_verified_chunks(Inputs(spark, folder)))


def link_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate error rate and throughput by stream and hour."""
    inputs = Inputs(spark, folder)
    return link.hourly_quality(
        _load_swept_chunks(inputs), inputs.read("chunk_votes"), inputs.catalogue
    )


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each uploaded chunk's performance table: every scheme in catalogue order, then the selected one."""
    inputs = Inputs(spark, folder)
    return reports.comparison_table(
        _load_symbol_chunks(inputs), inputs.read("chunk_votes"), inputs.receiver
    )


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the report for each verified chunk as human-readable text."""
    inputs = Inputs(spark, folder)
    report_df = _load_verified_chunks(inputs).transform(
        reports.reporter(inputs.catalogue, "voted_at")
    )
    return report_df.select(
        *CHUNK_KEY,
        "title",
        LABEL,
        "snr_text",
        "votes_text",
        SELECTION_COLUMN,
        "table_lines"
    )


def sample_example(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample one chunk with its features, votes, selected scheme and true label for a spot check."""
    inputs = Inputs(spark, folder)
    return reports.example_chunk(
        *map(inputs.read, ("stream_samples", "transmissions", "chunk_votes"))
    )


def verify_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every chunk under each scheme from streams of samples, transmissions and votes arriving in any order."""
    job = start_verifier(Inputs(spark, folder), new_run_folder(spark, "verify")).wait()
    return job.table("comparisons").read()


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's per-stream time series, updated incrementally from the vote stream."""
    job = start_metric_history(
        Inputs(spark, folder), new_run_folder(spark, "history")
    ).wait()
    return job.table("history").read()


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one report per classification of an uploaded chunk and return the stored metrics."""
    job = start_vote_reports(
        Inputs(spark, folder), new_run_folder(spark, "reports")
    ).wait()
    return (
        job.table("reports")
        .read()
        .drop("title", "snr_text", "votes_text", "comparison", "table_lines")
    )


def _load_symbol_chunks(inputs: Inputs) -> DataFrame:
    return link.build_symbol_chunks(
        inputs.read("stream_samples"), inputs.read("transmissions"), inputs.receiver
    )


def _load_swept_chunks(inputs: Inputs) -> DataFrame:
    return link.sweep_chunks(_load_symbol_chunks(inputs), inputs.receiver)


def _load_verified_chunks(inputs: Inputs) -> DataFrame:
    return link.verify_selected(
        _load_symbol_chunks(inputs), inputs.read("chunk_votes"), inputs.receiver
    )
