"""Exact-size random splits without a global sort.

Rows are ordered by a hash of their key. A histogram of the hashes' leading bits identifies the bucket that
contains a target rank, and only that bucket is sorted. The row at that rank becomes a cutoff that any task can
compare against, so the table itself is never shuffled and the result is independent of its partitioning.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from iqloom.constants import LABEL, SEED
from iqloom.functions.draws import draw

TEST_FRACTION = 0.333
BUCKET_BITS = 14


def sample_one_row(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample one row uniformly at random by key. Returns no rows if the input is empty."""
    return df.orderBy(draw("example", *key_cols, seed=seed), *key_cols).limit(1)


def split_train_test(
    df: DataFrame,
    key_cols: Sequence[str],
    is_eligible: Column,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: `test` for ceil(test_fraction * n) of the n eligible rows, `train` for the rest.

    Ineligible rows get `none`. The split is not stratified and depends only on the set of eligible keys,
    which must be unique.
    """
    fraction = Fraction(str(test_fraction))
    sort_key = _random_sort_key("split", key_cols, seed)
    n_test_expr = f"(size * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    cutoffs = _find_rank_cutoffs(
        df.filter(is_eligible), sort_key, is_eligible, [n_test_expr]
    )
    is_test = _is_after_cutoff(sort_key, cutoffs.get((True, 0))) == 0
    return df.withColumn(
        "split",
        when(is_eligible, when(is_test, "test").otherwise("train")).otherwise("none"),
    )


def assign_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    labels: Sequence[str],
    n_folds: int,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based `fold`, stratified so that each label's row count differs by at most one between folds."""
    sort_key = _random_sort_key("fold", key_cols, seed)
    fold_end_ranks = [
        f"size div {n_folds} * {k} + least(size % {n_folds}, {k})"
        for k in range(1, n_folds)
    ]
    cutoffs = _find_rank_cutoffs(
        df.filter(col(LABEL).isin(*labels)), sort_key, col(LABEL), fold_end_ranks
    )
    fold_exprs = []
    for label_idx, label in enumerate(labels):
        base_fold = sum(
            _is_after_cutoff(sort_key, cutoffs.get((label, cutoff_idx)))
            for cutoff_idx in range(n_folds - 1)
        )
        # Rotate the starting fold per label so that the remainder rows don't all go to the first folds.
        fold_exprs.append(
            when(
                col(LABEL) == label,
                (base_fold + label_idx * n_folds // len(labels)) % n_folds,
            )
        )
    return df.withColumn("fold", coalesce(*fold_exprs))


def _random_sort_key(namespace: str, key_cols: Sequence[str], seed: int) -> Column:
    """Return a struct that sorts rows randomly: a 63-bit hash, then the key as a tiebreaker for collisions."""
    return _positional_struct(
        [
            shiftrightunsigned(draw(namespace, *key_cols, seed=seed), 1),
            *map(col, key_cols),
        ]
    )


def _positional_struct(fields: Sequence[Column]) -> Column:
    return struct(*(field.alias(f"_{idx}") for idx, field in enumerate(fields)))


def _is_after_cutoff(sort_key: Column, cutoff: Row | None) -> Column:
    """Return 1 for rows that sort after the cutoff, else 0. A `None` cutoff precedes every row."""
    return (
        lit(1)
        if cutoff is None
        else (sort_key > _positional_struct([lit(value) for value in cutoff])).cast(
            "int"
        )
    )


def _find_rank_cutoffs(
    df: DataFrame, sort_key: Column, stratum: Column, rank_exprs: Sequence[str]
) -> dict[tuple, Row]:
    """Return the `sort_key` value at each target rank of each stratum, keyed by (stratum, index in `rank_exprs`).

    `rank_exprs` are SQL expressions over the stratum's `size` that give 1-based ranks. Rank 0 matches no row
    and is omitted.
    """
    bucket = shiftright(sort_key["_0"], 63 - BUCKET_BITS)
    bucketed_df = df.select(
        stratum.alias("stratum"), bucket.alias("bucket"), sort_key.alias("order")
    )
    # Each window partition below has at most 2 ** BUCKET_BITS rows, and the result has one row per stratum and rank.
    histogram_df = bucketed_df.groupBy("stratum", "bucket").agg(
        count("*").alias("n_rows")
    )
    targets_df = (
        histogram_df.selectExpr(
            "*",
            "sum(n_rows) OVER (PARTITION BY stratum) AS size",
            "sum(n_rows) OVER (PARTITION BY stratum ORDER BY bucket) - n_rows AS n_before",
        )
        .selectExpr("*", f"posexplode(array({', '.join(rank_exprs)})) AS (cut, rank)")
        .filter("rank - n_before BETWEEN 1 AND n_rows")
    )
    bucket_window = Window.partitionBy("stratum", "cut").orderBy("order")
    ranked_df = bucketed_df.join(
        broadcast(targets_df), ["stratum", "bucket"]
    ).withColumn("at", row_number().over(bucket_window))
    return {
        (row.stratum, row.cut): row.order
        for row in ranked_df.filter("n_before + at = rank").collect()
    }
