"""The bridge between array columns and the NumPy helpers that Spark has no built-in for."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def array_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of one row's values into an Arrow UDF.

    Rows cross to Python in Arrow batches. Array cells arrive as NumPy views of the batch, so no sample
    ever becomes a Python object. Structs are returned as tuples.
    """

    def decorate(helper: Callable) -> Callable[..., Column]:
        spark_type = DataType.fromDDL(return_type)
        arrow_type = to_arrow_type(spark_type)

        def over_batch(*columns):
            return pa.array(
                [helper(*row) for row in zip(*map(_cells, columns))], arrow_type
            )

        over_batch.__name__ = helper.__name__
        return arrow_udf(over_batch, spark_type)

    return decorate


def prevent_inlining(value: Column) -> Column:
    """The same value, as a column that Spark won't inline into the expressions that use it.

    Right after an aggregation, a Python result that feeds another Python function is otherwise computed
    again for every field that is read from it.
    """
    return explode(array(value))


def as_complex(i: np.ndarray, q: np.ndarray | float) -> np.ndarray:
    """The samples `i + jq` in double precision."""
    samples = np.empty(i.shape, np.complex128)
    samples.real, samples.imag = i, q
    return samples


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """A non-empty batch of equally long arrays as a double-precision matrix, one row each."""
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(column), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a batch of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _cells(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy().tolist()
    present = column.is_valid().to_numpy(zero_copy_only=False)
    return [
        values[start:end] if here else None
        for start, end, here in zip(offsets, offsets[1:], present)
    ]
