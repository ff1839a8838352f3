"""Test that each corpus pipeline stage applies only its intended transformation. The credential is a dummy value."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from iqloom.llm.queries import PACKING_VOCABULARY
from tests.llm import brute_force
from tests.llm.samples import collect_sorted_by_id, documents, apply_random_edits, prose

BENCHMARK_ITEM = prose(500, 40)
CLEAN_ROWS = [
    (n, prose(n, 150, lang), lang) for n, lang in enumerate(["en", "de", "es"] * 5)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    dirty_rows = [
        (20, "1234 #### 5678", "en"),
        (21, "καλημέρα κόσμε", None),
        (22, CLEAN_ROWS[0][1], "en"),
        (23, apply_random_edits(CLEAN_ROWS[1][1], 2, 0), "de"),
        (24, f"{prose(24, 200)} {BENCHMARK_ITEM}", "en"),
        (25, f"{prose(25, 50)} password=made0up0value", "en"),
    ]
    docs_df = documents(spark, CLEAN_ROWS + dirty_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_packs_only_clean_and_masked_text(spark, folder):
    texts = {n: text for n, text, _ in CLEAN_ROWS} | {
        25: f"{prose(25, 50)} password=[SECRET]"
    }
    token_ids = {
        n: np.array(brute_force.token_ids(text, PACKING_VOCABULARY), "<u4")
        for n, text in texts.items()
    }
    packed_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "length", "ids_crc32"
    )
    assert sorted(packed_df.collect()) == [
        (n, len(tokens), zlib.crc32(tokens)) for n, tokens in token_ids.items()
    ]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.keep_known_languages, [2, 3, 4, -(2**63), 2**63 - 1]),
        (corpus_pipeline.keep_one_of_each, [7, 8, None]),
        (corpus_pipeline.drop_benchmark_leaks, []),
        (corpus_pipeline.mask_secrets, []),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, folder, odd_documents, stage, dropped
):
    input_df = odd_documents.withColumn("n_chars", length("text").cast("long"))
    input_df = input_df.withColumn("lang", when(col("text") != "x", col("lang")))
    filtered_df = stage(spark, input_df, folder)
    before = Counter(input_df.collect())
    after = Counter(filtered_df.collect())
    assert filtered_df.dtypes == input_df.dtypes and after <= before
    assert [
        row.doc_id for row in collect_sorted_by_id((before - after).elements())
    ] == [n for (n,) in collect_sorted_by_id(zip(dropped))]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_run_without_labels_or_char_counts_and_preserve_session_config(
    spark, folder, name, stage
):
    rows = [(n, text, None) for n, text, _ in CLEAN_ROWS]
    original_conf = spark.conf.getAll
    assert sorted(stage(spark, documents(spark, rows), folder).collect()) == rows
    assert spark.conf.getAll == original_conf


def test_packs_all_edge_case_rows(spark, folder, odd_documents):
    assert (
        corpus_pipeline.pack_sequences(spark, odd_documents, folder)
        .filter("piece = 0")
        .count()
        == 12
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(
        spark, documents(spark, []).withColumn("n_chars", lit(0)), folder
    ).isEmpty()
