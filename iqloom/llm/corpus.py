"""Schemas and a reader for the text tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read `<input_dir>/<table>.parquet`, which may be a single file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{str(input_dir).rstrip('/')}/{table}.parquet"
    )


def held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False)).alias(
        "held_out"
    )
