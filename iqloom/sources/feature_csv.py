"""Read and write feature tables as CSV files with a header, twelve columns and no key column."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    translate,
)

from iqloom.constants import FEATURE_TABLE_COLUMNS, LABEL
from iqloom.functions.numeric import finite_or_default
from iqloom.functions.text import (
    ANY_FIELD_PATTERN,
    DECIMAL_PATTERN,
    parse_csv_fields,
    csv_field_pattern,
)
from iqloom.sources.table import Table

HEADER = ",".join(FEATURE_TABLE_COLUMNS)
LINE_KEY = ("file_path", "line_no")


def write_feature_csv(features_df: DataFrame, path: str, profile: str) -> None:
    """Overwrite the CSV files at `path` with the twelve feature table columns, one line per row.

    Non-finite numbers are written as empty fields, and line breaks in labels are replaced with spaces.
    """
    label = nullif(translate(LABEL, "\r\n", "  "), lit(""))
    fields = (
        (label if name == LABEL else finite_or_default(name)).alias(name)
        for name in FEATURE_TABLE_COLUMNS
    )
    Table(features_df.sparkSession, path).replace(
        features_df.select(*fields), "csv", properties={"profile": profile}
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of `file_path`, `line_no` (1-based) and `line_text`.

    Lines are numbered within each file split and then offset by the line count of the preceding splits,
    so no single task has to process an entire large file.
    """
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    split_window = Window.partitionBy("file_path", "split").orderBy("read_order")
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits_df = lines_df.groupBy("file_path", "split").count()
    splits_df = splits_df.withColumn(
        "lines_before", F.sum("count").over(file_window) - col("count")
    )
    numbered_df = lines_df.withColumn("place", row_number().over(split_window)).join(
        splits_df, ["file_path", "split"]
    )
    return numbered_df.select(
        "file_path", (col("lines_before") + col("place")).alias("line_no"), "line_text"
    )


def parse_feature_lines(
    lines_df: DataFrame, key: tuple[str, ...] = LINE_KEY
) -> DataFrame:
    """Parse each data line into the twelve columns, along with its key, raw text and a `valid` flag.

    Blank lines and headers are skipped wherever they appear. A line is valid if it has twelve fields
    and each numeric field is empty, infinite or a decimal number. Empty and infinite values become null, as
    do all values of an invalid line.
    """
    number_pattern = csv_field_pattern(f"-?inf|{DECIMAL_PATTERN}")
    patterns = [
        ANY_FIELD_PATTERN if name == LABEL else number_pattern
        for name in FEATURE_TABLE_COLUMNS
    ]
    fields = col("fields")
    parsed_columns = [
        (
            fields[name]
            if name == LABEL
            else finite_or_default(f"try_cast(fields.{name} AS double)")
        ).alias(name)
        for name in FEATURE_TABLE_COLUMNS
    ]
    return (
        lines_df.filter(~col("line_text").isin("", HEADER))
        .withColumn(
            "fields", parse_csv_fields("line_text", FEATURE_TABLE_COLUMNS, patterns)
        )
        .select(*key, fields.isNotNull().alias("valid"), *parsed_columns, "line_text")
    )
