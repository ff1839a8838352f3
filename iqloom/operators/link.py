"""Link quality metrics for every candidate scheme on a recording, and for the selected scheme.

Each recording is demodulated once per scheme. The results are stored in its `sweep` column, an array with
one entry per scheme, so selection, comparison and reporting need no further join or demodulation.
Votes are joined before demodulation, while the chunks are still partitioned by chunk key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline_outer

from iqloom.catalogue import Catalogue
from iqloom.constants import CHUNK_KEY, CHUNK_SAMPLES, CHUNK_SECONDS, LABEL
from iqloom.functions.clock import floor_time
from iqloom.functions.demodulation import Receiver
from iqloom.operators.captures import intact, deduplicate_captures
from iqloom.operators.chunks import PackingSpec, attach_transmissions
from iqloom.operators.samples import assign_chunks
from iqloom.operators.votes import SELECTION_COLUMN, get_selected_schemes

LINK_METRICS = ("ber", "raw_ber", "throughput")


def symbol_packing(receiver: Receiver) -> PackingSpec:
    """Return a packing spec that keeps only the samples the receiver reads (all of them if it has filter taps)."""
    return PackingSpec(
        stride=(
            1
            if receiver.taps
            else math.gcd(receiver.samples_per_symbol, receiver.offset, CHUNK_SAMPLES)
        )
    )


def with_sweep(
    chunks: DataFrame, receiver: Receiver, packing: PackingSpec | None = None
) -> DataFrame:
    """Add `sweep` (`scheme` and `LINK_METRICS`, in catalogue order) to packed chunks with ground truth and a label."""
    sweep = receiver.sweep(
        "i", "q", "truth", LABEL, (packing or symbol_packing(receiver)).layout
    )
    return chunks.withColumn("sweep", sweep).drop("layout", "truth")


def get_sweep_entry(scheme_col: str = SELECTION_COLUMN) -> Column:
    """Return the `sweep` entry for the scheme in `scheme_col` (default: the selected scheme), or null if absent."""
    return expr(f"get(sweep, int(array_position(sweep.scheme, {scheme_col})) - 1)")


def explode_sweep(sweep_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per `sweep` entry, with `keep_cols` followed by the entry's fields."""
    # With plain `inline`, Spark would add a non-empty filter on the array and run the demodulation twice.
    return sweep_df.select(*keep_cols, inline_outer("sweep"))


def is_selected() -> Column:
    """Return whether a row of `explode_sweep` output belongs to the selected scheme."""
    return col("scheme").eqNullSafe(col(SELECTION_COLUMN)).alias("is_selected")


def sweep_captures(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Compute `sweep` for each valid capture, including unlabelled ones."""
    sweep = receiver.sweep("i", "q", "truth", LABEL)
    return deduplicate_captures(
        intact(captures).select("capture_id", sweep.alias("sweep"))
    )


def build_symbol_chunks(
    samples: DataFrame, transmissions: DataFrame, receiver: Receiver
) -> DataFrame:
    """Pack the symbol samples of each chunk that has a valid sample, and join its transmission log record."""
    return attach_transmissions(
        symbol_packing(receiver).pack(assign_chunks(samples)), transmissions
    )


def sweep_chunks(chunks: DataFrame, receiver: Receiver) -> DataFrame:
    """Return `sweep`, the true scheme and the SNR for each chunk from `build_symbol_chunks`."""
    return with_sweep(chunks, receiver).select(*CHUNK_KEY, LABEL, "snr_db", "sweep")


def verify_selected(
    chunks: DataFrame, votes: DataFrame, receiver: Receiver
) -> DataFrame:
    """Return the symbol chunks whose latest votes select a scheme, with the votes, `sweep` and its `selected` entry."""
    voted_df = chunks.join(
        get_selected_schemes(votes, receiver.catalogue), list(CHUNK_KEY)
    )
    return with_sweep(voted_df, receiver).withColumn("selected", get_sweep_entry())


def find_better_schemes(verified_df: DataFrame) -> DataFrame:
    """Return the verified chunks where another scheme has a lower BER. Ties are broken by catalogue order."""
    # Explode an array of zero or one entries, because a filter would be pushed down and run the demodulation twice.
    best_expr = "slice(filter(sweep, entry -> entry.ber = array_min(sweep.ber) AND entry.ber < selected.ber), 1, 1)"
    return verified_df.selectExpr("*", f"explode({best_expr}) AS best").selectExpr(
        *CHUNK_KEY,
        SELECTION_COLUMN,
        "selected.ber AS selected_ber",
        "best.scheme AS best_scheme",
        "best.ber AS best_ber",
        "best.throughput - selected.throughput AS throughput_change",
    )


def with_dashboard_metrics(chunks: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add the dashboard columns: elapsed time, the selected scheme's index and its `LINK_METRICS`.

    The error rates are null when `sweep` is null. Throughput is nominal and depends only on the selected scheme.
    """
    return chunks.withColumns(
        {
            "time_s": col("chunk_no") * CHUNK_SECONDS,
            "scheme_idx": catalogue.index_of(SELECTION_COLUMN),
            "ber": get_sweep_entry()["ber"],
            "raw_ber": get_sweep_entry()["raw_ber"],
            "throughput": catalogue.throughput_of(SELECTION_COLUMN),
        }
    )


def hourly_quality(
    sweep_df: DataFrame, votes: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Aggregate throughput over chunks with a selected scheme, and BER over verified ones, per stream and UTC hour."""
    metrics_df = with_dashboard_metrics(
        get_selected_schemes(votes, catalogue).join(sweep_df, list(CHUNK_KEY), "left"),
        catalogue,
    )
    return metrics_df.groupBy(
        "stream_id", floor_time("voted_at", 3600).alias("hour_start")
    ).agg(
        count("*").alias("n_chunks"),
        avg("throughput").alias("mean_throughput"),
        count("ber").alias("n_verified"),
        avg("ber").alias("mean_ber"),
        F.max("ber").alias("max_ber"),
    )


def scheme_throughput(transmissions: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute air time and nominal data volume per stream and transmitted scheme."""
    transmitted_df = transmissions.filter(catalogue.contains(LABEL)).select(
        *CHUNK_KEY, col(LABEL).alias("scheme")
    )
    return (
        transmitted_df.distinct()
        .groupBy("stream_id", "scheme")
        .agg(count("*").alias("n_chunks"))
        .withColumn("throughput", catalogue.throughput_of("scheme"))
        .withColumn("air_time_s", col("n_chunks") * CHUNK_SECONDS)
        .withColumn(
            "nominal_bits", (col("throughput") * col("air_time_s")).cast("bigint")
        )
    )
