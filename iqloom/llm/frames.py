"""DataFrame steps that the text operators share."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from iqloom.llm.batches import release_memory, iter_text_batches

# The salts that occur in a group are gathered as the bits of one integer.
NUM_SALTS = 64


def sanitize_text(column: str) -> Column:
    """A text column as the operators read it: null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_udf(return_type: str) -> Callable[[Callable], Callable[[str], Column]]:
    """Turn a function of an Arrow array of texts into a function of a text column's name.

    It is called with about a megabyte of whole texts at a time, never with nulls, and returns an Arrow
    array or a list with one value per text. Structs in a list are tuples.
    """

    def decorate(over_slice: Callable) -> Callable[[str], Column]:
        spark_type = DataType.fromDDL(return_type)
        arrow_type = to_arrow_type(spark_type)

        def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for values in map(over_slice, iter_text_batches(batch)):
                    yield (
                        values.cast(arrow_type)
                        if isinstance(values, pa.Array)
                        else pa.array(values, arrow_type)
                    )
            release_memory()

        over_batches.__name__ = over_slice.__name__
        udf = arrow_udf(over_batches, spark_type)
        return lambda column: udf(sanitize_text(column))

    return decorate


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any of the same names.

    The struct is computed once per row, whatever filters and expressions later use its fields.
    """
    name = f"fields_{uuid.uuid4().hex}"
    extended = rows.select("*", explode(array(struct)).alias(name))
    return (
        extended.drop(*extended.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    totals: list[Column],
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Give each row the aggregates of all rows with its key, and keep the groups that satisfy `having`.

    This is a window over the key that never gathers a group in one task. The totals are pre-aggregated, and
    joined back on the key and a salt drawn from `spread_by`. Both sides of that join are plain shuffles, so
    adaptive execution can split a salted part further.
    """
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    groups = (
        salted.groupBy(key)
        .agg(*totals, expr("bit_or(shiftleft(1L, salt)) AS salts"))
        .where(having)
    )
    salts = expr(
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> bit_get(salts, bit) = 1)"
    )
    return salted.join(groups.withColumn("salt", explode(salts)), [key, "salt"]).drop(
        "salt", "salts"
    )


def sample_texts(
    rows: DataFrame, id_column: str, text_column: str, size: int
) -> DataFrame:
    """The distinct texts, as `text`, of the `size` ids with the smallest hashes, or of all if there are no more.

    The draw reads only the ids, and doesn't depend on how the rows are partitioned.
    """
    draw = xxhash64(id_column) / 2.0**64 + 0.5
    likely = rows.where(draw <= (2 * size + 100) / max(rows.count(), 1))
    drawn = likely.select(draw.alias("draw"), sanitize_text(text_column).alias("text"))
    last = (
        drawn.select("draw").orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    )
    one_per_id = (
        drawn.where(col("draw") <= lit(last))
        .groupBy("draw")
        .agg(F.min("text").alias("text"))
    )
    return one_per_id.select("text").distinct()
