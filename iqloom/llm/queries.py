"""Predefined queries. Each applies one operator to a full table in the input folder and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from iqloom.llm.corpus import held_out, read_table
from iqloom.llm.decontamination import find_leaks, split_questions
from iqloom.llm.extraction import extract_main_text, fit_block_labeller
from iqloom.llm.frames import with_group_aggregates
from iqloom.llm.language import fit_language_profiles, identify_languages
from iqloom.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from iqloom.llm.packing import split_into_pieces, pack_pieces
from iqloom.llm.passages import remove_repeated_passages
from iqloom.llm.periodic_runs import collapse_runs, summarise_runs
from iqloom.llm.repeats import remove_repeats
from iqloom.llm.secret_scan import (
    SECRET_KINDS,
    LITERAL_KIND,
    SECRET_PATTERNS,
    find_secrets,
)
from iqloom.llm.token_shards import write_token_shards
from iqloom.llm.tokens import get_tokenizer_path
from iqloom.llm.toxicity import fit_toxicity, score_toxicity
from iqloom.llm.vector_codes import encode_vectors, fit_codebooks
from iqloom.operators.joins import broadcast_if_small
from iqloom.sources.workspace import materialize, new_run_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
SHARD_VOCABULARY = "word_bpe_49k.json"


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_main_blocks"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences, returning each piece's position and token id checksum."""
    documents = read_table(spark, folder, "documents")
    pieces = split_into_pieces(
        documents, get_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels outside the 20% holdout provide the positive examples and class prior."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(
        ~held_out() & col("toxic").isin(0, 1)
    )
    positives = documents.join(
        broadcast_if_small(labels.filter("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    model = fit_toxicity(
        positives,
        documents.filter(~held_out()),
        prior=labels.agg(avg("toxic")).first()[0] or 0.0,
    )
    predicted = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out(), col("toxicity").alias("score"), predicted
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate substrings of at least 400 bytes.

    `has_duplicates` also flags repeats of more than 50 words that are below the byte threshold and so not removed.
    """
    return remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=400, flag_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "has_duplicates",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: matched items, maximum overlap and question-only matches."""
    items = split_questions(read_table(spark, folder, "benchmark"))
    return find_leaks(read_table(spark, folder, "documents"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.score), 0) AS bm25_score",
        "coalesce(array_max(leaks.question_overlap), 0) AS question_overlap",
        "coalesce(array_max(leaks.answer_overlap), 0) AS answer_overlap",
        "bare_questions.item_id AS question_only_ids",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's position, length and checksum."""
    documents = read_table(spark, folder, "documents")
    output_dir = new_run_folder(spark, "token-shards")
    shards = write_token_shards(
        documents, output_dir, get_tokenizer_path(SHARD_VOCABULARY), END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 85% on three-word shingles."""
    return near_duplicate_components(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the pattern matches, and the spans of all secrets.

    A pattern's span covers the full match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        start = secret["start"] - secret["lead"]
        rank = array_position(lit(list(SECRET_KINDS)), secret["kind"])
        return struct(
            start.alias("start"),
            rank,
            secret["end"].alias("end"),
            secret["kind"].alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_span))
        return array_join(
            transform(
                matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(LITERAL_KIND)).cast("long").alias(f"n_{LITERAL_KIND}"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, using profiles fitted on labelled documents outside the 20% holdout."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", col("lang_score").alias("score")
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's runs of at least four consecutive repetitions, with a digest of the collapsed text."""
    return summarise_runs(collapse_runs(read_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate passages of at least 35 words."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
        "size(removed) > 0 AS has_duplicates",
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each finite embedding to a four-byte code, and report the quantization error per vector and label.

    An error that overflows 64 bits is null.
    """
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct so that null labels compare equal.
    codes = encode_vectors(vectors, codebooks).select(
        "vec_id", "code", "error", struct("label").alias("label")
    )
    label_error = expr(
        "if(count(error) = count(*), try_sum(error), NULL) AS label_error"
    )
    with_label_error = with_group_aggregates(
        materialize(codes), "label", [label_error], "vec_id"
    )
    digest = lit(codebooks.digest()).alias("codebooks_sha256")
    return with_label_error.select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )
