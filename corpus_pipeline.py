"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input produces empty
output. No stage modifies the configuration of the session passed to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from iqloom.llm.corpus import read_table
from iqloom.llm.decontamination import find_leaks, split_questions
from iqloom.llm.language import UNDETERMINED, fit_language_profiles, identify_languages
from iqloom.llm.near_duplicates import drop_near_duplicates
from iqloom.llm.packing import split_into_pieces, pack_pieces
from iqloom.llm.queries import END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from iqloom.llm.secret_scan import redact_secrets
from iqloom.llm.tokens import get_tokenizer_path
from iqloom.session import limit_arrow_batch_size
from iqloom.sources.workspace import new_run_folder

# Below this score, three quarters of a document's frequent n-grams are missing from each known language profile.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no language in `lang`, including null texts and texts without letters.

    Documents with a null `lang` are still classified by their text, and duplicate rows get the same result. If no
    document is labelled, language profiles cannot be fitted, so every document containing a letter is kept.
    """
    docs = limit_arrow_batch_size(docs)
    if docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).isEmpty():
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        _wrap_row_in_struct(docs), fit_language_profiles(docs)
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known_language).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Identical rows collapse to one. Null and blank texts never match other documents. Rows with a null id are dropped.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing both the question and the answer of a benchmark item. Null and empty texts are kept."""
    benchmark_df = split_questions(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_wrap_row_in_struct(limit_arrow_batch_size(docs)), benchmark_df)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in `text` and recompute `n_chars` if that column exists. Null texts stay null."""
    redacted_df = redact_secrets(limit_arrow_batch_size(docs))
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document piece, with their checksum and position in a 1,024-token sequence.

    A null or empty text yields a single end token. Use `assemble_sequences` to get one row per sequence.
    """
    pieces_df = split_into_pieces(
        limit_arrow_batch_size(docs),
        get_tokenizer_path(PACKING_VOCABULARY),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in shared storage."""
    output_dir = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all input columns, so operator output columns cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
