"""Built-in expressions over arrays of samples, symbols or labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr
from pyspark.sql.types import DataType

from iqloom.functions.sql import build_case_sql


def is_finite_array(values: str) -> Column:
    """True if the array is non-empty and has no null, NaN or infinite element; else false or null."""
    return expr(
        f"array_size({values}) > 0 AND forall({values}, x -> abs(x) < float('inf'))"
    )


def head(values: str, length: int) -> Column:
    return expr(f"slice({values}, 1, {length})")


def truncate_or_pad(values: str, length: int, element_type: DataType) -> Column:
    """Exactly `length` elements: the first ones, followed by zeros. A null array stays null."""
    padding = expr(
        f"array_repeat(CAST(0 AS {element_type.simpleString()}), {length} - array_size({values}))"
    )
    return concat(head(values, length), padding)


def energy(i: str, q: str) -> Column:
    """The sum of squared magnitudes, in double precision."""
    return expr(
        " + ".join(
            f"aggregate({values}, 0D, (total, x) -> total + double(x) * x)"
            for values in (i, q)
        )
    )


def label_index(label: str, labels: Sequence[str]) -> Column:
    """The place of the label in `labels`, from 0; null if it isn't one of them."""
    return expr(
        f"int({build_case_sql(label, {name: place for place, name in enumerate(labels)})})"
    )
