"""Filtering, splitting and partitioning of feature tables for model training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from iqloom.catalogue import Catalogue
from iqloom.constants import LABEL, MODEL_INPUTS, SCHEME_NAMES
from iqloom.functions.arrays import label_index
from iqloom.functions.numeric import is_finite
from iqloom.operators.sampling import split_train_test
from iqloom.sources.workspace import cached, materialize

# Training makes hundreds of passes, and launching a task costs about as much as processing this many rows.
# A pass over n rows is therefore fastest with sqrt(n / TASK_OVERHEAD_ROWS) tasks.
TASK_OVERHEAD_ROWS = 6_000

# Each partition must fit in memory. A row takes 4 kB in kernel space, so the limit is lower there.
MAX_TASK_ROWS = 100_000
KERNEL_TASK_ROWS = 25_000


def has_finite_inputs() -> Column:
    """Return a predicate that is true when all nine model inputs are finite."""
    return is_finite(*MODEL_INPUTS)


def is_trainable(labels: Sequence[str] = SCHEME_NAMES) -> Column:
    """Return a predicate that is true when all inputs are finite and the label exactly matches one of `labels`."""
    return has_finite_inputs() & col(LABEL).isin(*labels)


def with_split(
    features: DataFrame, key: Sequence[str], labels: Sequence[str] = SCHEME_NAMES
) -> DataFrame:
    """Add a `split` column: `train` or `test` for trainable rows, `none` otherwise."""
    return split_train_test(features, key, is_trainable(labels))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(col("split").isin(*splits))


def assemble_features(
    features: DataFrame, key: Sequence[str], catalogue: Catalogue
) -> DataFrame:
    """Assemble the inputs of each all-finite row into an array, excluding the link metrics that leak the label.

    `label_idx` indexes labels in byte order, like the models and the vote; `scheme_idx` uses catalogue order.
    """
    return features.filter(has_finite_inputs()).select(
        *key,
        array(*MODEL_INPUTS).alias("features"),
        LABEL,
        label_index(LABEL, sorted(catalogue.names)).alias("label_idx"),
        catalogue.index_of(LABEL).alias("scheme_idx"),
    )


def task_count(df: DataFrame) -> int:
    """Return the number of tasks per training pass. It affects the model, so it must not depend on the hardware."""
    n_rows = df.count()
    return max(
        1,
        math.ceil(math.sqrt(n_rows / TASK_OVERHEAD_ROWS)),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )


def repartition_for_kernel(df: DataFrame, n_rows: int) -> DataFrame:
    """Limit partitions to about 100 MB in kernel space. The shuffle happens before the kernel map widens the rows."""
    n_partitions = math.ceil(n_rows / KERNEL_TASK_ROWS)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_partitions > df.rdd.getNumPartitions()
        else df
    )


@contextmanager
def laid_out(
    df: DataFrame, key: Sequence[str], *extra_cols: str
) -> Iterator[DataFrame]:
    """Yield the training inputs and label, hash-partitioned and sorted by key, checkpointed and cached.

    Bagging and binning sample per partition, so partitioning deterministically by key makes the fitted
    model independent of the input row order, the source file layout and the number of cores.
    """
    partitioned_df = df.repartition(task_count(df), *key).sortWithinPartitions(*key)
    with cached(
        materialize(partitioned_df.select(*MODEL_INPUTS, LABEL, *extra_cols))
    ) as cached_df:
        yield cached_df
