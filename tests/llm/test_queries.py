"""Test the built-in text queries on the recorded tables against brute-force references or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from iqloom.llm import queries
from iqloom.llm.__main__ import main
from iqloom.llm.corpus import read_table
from tests.llm import brute_force
from tests.llm.samples import documents, prose


def column(folder: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(recorded_folder):
    return column(recorded_folder, "documents", "text")


def test_main_texts_extracts_article_text(spark, recorded_folder):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]+>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = column(recorded_folder, "pages", "html")
    result_df = queries.main_texts(spark, recorded_folder)
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    ]
    assert sorted(result_df.select("page_id", "text", "n_chars").collect()) == expected


def test_packed_pieces_preserves_all_tokens_with_under_one_percent_padding(
    spark, recorded_folder, texts
):
    actual = queries.packed_pieces(spark, recorded_folder).collect()
    expected = []
    for doc_id, text in texts.items():
        ids = brute_force.token_ids(text, queries.PACKING_VOCABULARY)
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [
            (doc_id, n, start, end - start, checksum(ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sorted(row[:5] for row in actual) == expected
    assert (
        len({row.sequence_id for row in actual})
        < 1.01 * sum(row.length for row in actual) / 1024
    )


def test_toxicity_scores_predicts_held_out_labels(spark, large_recorded_folder):
    scores_df = queries.toxicity_scores(spark, large_recorded_folder).filter("held_out")
    labeled_df = scores_df.join(
        read_table(spark, large_recorded_folder, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.88 and positive_rate_by_label[0] <= 0.01


def test_repeated_spans(spark, recorded_folder, texts):
    results = brute_force.remove_repeated_spans(list(texts.values()), 400)
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(texts.items(), results)
    ]
    ngram_flags = brute_force.flag_repeated_word_ngrams(list(texts.values()), 51)
    expected = [
        (*row, row[2] > 0 or has_repeated_ngram)
        for row, has_repeated_ngram in zip(expected, ngram_flags)
    ]
    assert sorted(queries.repeated_spans(spark, recorded_folder).collect()) == expected


def test_repeated_spans_flags_but_keeps_repeats_over_50_words_and_under_400_bytes(
    spark, tmp_path
):
    long_span, short_span = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    texts = [
        f"{prose(1, 90)} {long_span} {prose(2, 90)}",
        long_span,
        f"{prose(3, 90)} {short_span} {prose(4, 90)}",
        short_span,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (n, len(text), 0, 0, brute_force.sha256(text), long_span in text)
        for n, text in enumerate(texts)
    ]
    assert sorted(queries.repeated_spans(spark, str(tmp_path)).collect()) == expected


def test_benchmark_leaks_lists_items_contained_in_each_document(
    spark, recorded_folder, texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        item_id: normalize(text)
        for item_id, text in column(recorded_folder, "benchmark", "text").items()
    }
    leaked_item_ids = (
        [item_id for item_id, item in items.items() if item in text]
        for text in map(normalize, texts.values())
    )
    expected = [
        (doc_id, bool(ids), len(ids), ids)
        for doc_id, ids in zip(texts, leaked_item_ids)
    ]
    assert (
        sorted(
            row[:4] for row in queries.benchmark_leaks(spark, recorded_folder).collect()
        )
        == expected
    )


def test_stored_tokens(spark, recorded_folder, texts):
    ids = [
        brute_force.token_ids(text, queries.SHARD_VOCABULARY) for text in texts.values()
    ]
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.stored_tokens(spark, recorded_folder).collect()) == list(
        expected
    )


def test_duplicate_components(spark, recorded_folder, texts):
    components_df = queries.duplicate_components(spark, recorded_folder).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == brute_force.duplicate_components(
        texts, 3, 85
    )


def test_secret_spans_via_cli(spark, recorded_folder, texts, tmp_path):
    main(["secret_spans", recorded_folder, str(tmp_path)], spark)
    expected = []
    for doc_id, text in texts.items():
        secrets = brute_force.find_secrets_by_pattern(text, whole_matches=True)
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        )
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == expected and any(
        row[1] for row in expected
    )


def test_secret_spans_lists_lexer_only_findings_alongside_pattern_matches(
    spark, tmp_path
):
    # Both credentials are dummy values.
    text = 'part = "q7#Lm2"\ntoken=made0up\ndb_pass = part'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    [actual] = queries.secret_spans(spark, str(tmp_path)).collect()
    assert actual == (
        1,
        1,
        0,
        0,
        brute_force.sha256("assign:16:29"),
        "literal:8:14,assign:16:29",
        1,
    )


def test_secret_spans_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    # All credentials are dummy values.
    text = f'😀 "API_Key" : "{"ab12" * 6}" token=short Secret=AKIA{"TEST" * 4}'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    [actual] = queries.secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:3:39,hex:15:39,assign:53:80,access:60:80"
    assert actual == (1, 2, 1, 1, brute_force.sha256(spans), spans, 0)


def test_document_languages_matches_held_out_labels(spark, recorded_folder):
    languages = column(recorded_folder, "documents", "lang")
    predictions_df = queries.document_languages(spark, recorded_folder)
    held_out = {
        row.doc_id: row.lang_pred for row in predictions_df.filter("held_out").collect()
    }
    assert held_out.keys() == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean([lang == languages[doc_id] for doc_id, lang in held_out.items()])
        >= 0.99
    )


def test_periodic_runs(spark, recorded_folder, texts):
    expected = [
        (doc_id, *brute_force.run_summary(brute_force.words_of(text)))
        for doc_id, text in texts.items()
    ]
    assert sorted(queries.periodic_runs(spark, recorded_folder).collect()) == expected


def test_repeated_passages(spark, recorded_folder, texts):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(deduplicated.split(" ") if deduplicated else ()),
            brute_force.sha256(deduplicated),
            bool(spans),
        )
        for doc_id, (n_words, spans, deduplicated) in zip(
            texts, brute_force.remove_duplicate_passages(list(texts.values()), 35)
        )
    ]
    assert (
        sorted(queries.repeated_passages(spark, recorded_folder).collect()) == expected
    )


def test_vector_codes(spark, recorded_folder):
    vectors, labels = (
        column(recorded_folder, "embeddings", name) for name in ("embedding", "label")
    )
    codes, errors, codebooks = brute_force.product_quantize(
        list(vectors.values()), 4, 256, 4
    )
    digest = brute_force.sha256(",".join(map(str, np.ravel(codebooks))))
    error_by_label = Counter()
    for label, error in zip(labels.values(), errors):
        error_by_label[label] += error
    expected = [
        (n, code.hex(), error, error_by_label[labels[n]], digest)
        for n, code, error in zip(vectors, codes, errors)
    ]
    assert sorted(queries.vector_codes(spark, recorded_folder).collect()) == expected
