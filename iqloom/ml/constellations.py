"""K-means refinement of the catalogue's constellations from received symbols."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from iqloom.constants import LABEL
from iqloom.functions.arrow import array_udf
from iqloom.functions.demodulation import Receiver, nearest_points
from iqloom.functions.sql import literal
from iqloom.operators.captures import filter_labelled, deduplicate_captures
from iqloom.sources.workspace import cached, materialize


def fit_constellations(
    captures: DataFrame, receiver: Receiver, iterations: int = 10
) -> DataFrame:
    """Return each catalogue point's fitted position, final cluster size and displacement (`moved`).

    Each iteration assigns every scaled symbol to the nearest point of its scheme, then updates each point to the
    mean of its symbols. All schemes share one pass per iteration, and only the centroids are collected to the driver.
    """

    @array_udf("binary")
    def extract_symbols(i, q):
        return receiver.symbol_samples(i, q).tobytes()

    scaled_df = filter_labelled(captures, receiver.catalogue).withColumn(
        "symbols", extract_symbols("i", "q")
    )
    deduped_df = deduplicate_captures(
        scaled_df.selectExpr("capture_id", f"{LABEL} AS scheme", "symbols")
    ).drop("capture_id")
    points = {scheme.name: scheme.points.copy() for scheme in receiver.catalogue}
    with cached(materialize(deduped_df)) as symbols_df:
        for _ in range(iterations - 1):
            for centroid in _compute_centroids(symbols_df, points).collect():
                points[centroid.scheme][centroid.point_idx] = complex(
                    centroid.mean_i, centroid.mean_q
                )

    sql_rows = (
        f"({', '.join(map(literal, (scheme.name, index, start.real, start.imag, last.real, last.imag)))})"
        for scheme in receiver.catalogue
        for index, (start, last) in enumerate(zip(scheme.points, points[scheme.name]))
    )
    columns = "scheme, point_idx, start_i, start_q, last_i, last_q"
    return (
        captures.sparkSession.sql(f"VALUES {', '.join(sql_rows)} AS points({columns})")
        .join(_compute_centroids(symbols_df, points), ["scheme", "point_idx"], "left")
        .withColumns({axis: coalesce(f"mean_{axis}", f"last_{axis}") for axis in "iq"})
        .selectExpr(
            "scheme",
            "point_idx",
            "i",
            "q",
            "coalesce(n_samples, 0) AS n_samples",
            "hypot(i - start_i, q - start_q) AS moved",
        )
    )


def _compute_centroids(
    symbols_df: DataFrame, points: Mapping[str, np.ndarray]
) -> DataFrame:
    """Compute the count and mean of the symbols nearest to each point, omitting empty clusters."""

    @array_udf("struct<n:array<bigint>, i:array<double>, q:array<double>>")
    def sum_by_point(scheme, symbol_bytes):
        samples = np.frombuffer(symbol_bytes, np.complex128)
        nearest = nearest_points(samples, points[scheme])
        return tuple(
            np.bincount(nearest, weights, len(points[scheme]))
            for weights in (None, samples.real, samples.imag)
        )

    return (
        symbols_df.withColumn("sums", sum_by_point("scheme", "symbols"))
        .selectExpr(
            "scheme", "sums.i", "sums.q", "posexplode(sums.n) AS (point_idx, n)"
        )
        .filter("n > 0")
        .groupBy("scheme", "point_idx")
        .agg(
            expr("sum(n) AS n_samples"),
            *(expr(f"sum({x}[point_idx]) / sum(n) AS mean_{x}") for x in "iq"),
        )
    )
