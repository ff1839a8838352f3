"""Tests that winnowing with Spark built-ins matches the reference algorithm and meets its detection guarantee."""

from functools import reduce
from random import Random

import pytest
from pyspark.sql.functions import expr

from iqloom.llm.winnowing import (
    BASE,
    CHARACTER_PATTERN,
    MODULUS,
    TOKEN_CODES,
    WinnowingConfig,
    fingerprint_documents,
    format_fingerprint,
    jaccard_similarity,
    match_fingerprints,
)
from tests.llm import brute_force
from tests.llm.samples import documents, prose


def compare_fingerprints(spark, pairs, config=WinnowingConfig()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprint_documents(
        fingerprint_documents(pairs_df, config, "a", "a"), config, "b", "b"
    )
    return df.select(
        jaccard_similarity(df.a, df.b), match_fingerprints(df.a, df.b)
    ).collect()


@pytest.mark.parametrize("k, window", [(1, 1), (3, 6), (5, 4), (40, 9)])
def test_fingerprint_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rng, sizes = Random(k), range(0, 130, 1 + k % 3)
    texts = [
        " ".join(rng.choices(words, k=size))
        for words in ("a", "ab", "abcdefgh")
        for size in sizes
    ]
    token_codes = expr(
        f"transform(array_remove(split(text, ' '), ''), word -> pmod(xxhash64(word), {TOKEN_CODES}))"
    )
    fingerprinted_df = fingerprint_documents(
        documents(spark, enumerate(texts)), WinnowingConfig(k, window)
    )
    for tokens, fingerprint in fingerprinted_df.select(
        token_codes, "fingerprint"
    ).collect():
        kgrams = [
            tokens[start : start + k]
            for start in range(max(len(tokens) - k + 1, bool(tokens)))
        ]
        hashes = [
            reduce(lambda acc, code: acc * BASE + code, kgram) % MODULUS
            for kgram in kgrams
        ]
        assert fingerprint == brute_force.winnow(hashes, window)


def test_shared_passage_at_guarantee_threshold_matches_at_correct_offset(spark):
    passages = [" ".join(f"w{n}x{pos}" for pos in range(8)) for n in range(150)]
    pairs = [
        (f"{prose(n, 11)} {passage} {prose(-n, 9)}", f"{prose(n, 30, 'de')} {passage}")
        for n, passage in enumerate(passages)
    ]
    for _, matches in compare_fingerprints(spark, pairs):
        assert matches and {
            right_pos - left_pos for left_pos, right_pos in matches
        } == {30 - 11}


def test_jaccard_similarity_reflects_overlap_and_ignores_case_and_whitespace(spark):
    text = prose(1, 2000)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5200)))
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, text[: len(text) // 2]),
        (cjk_text, cjk_text[512:]),
    ]
    scores = [
        row[0]
        for row in compare_fingerprints(
            spark, [*pairs, (text, prose(2, 900, "de")), ("", None), ("", "word")]
        )
    ]
    assert scores == [
        1,
        pytest.approx(0.5, abs=0.05),
        pytest.approx(0.5, abs=0.05),
        0,
        1,
        0,
    ]
    assert (
        compare_fingerprints(
            spark,
            [(text, text.replace(" ", ""))],
            WinnowingConfig(12, 8, CHARACTER_PATTERN),
        )[0][0]
        == 1
    )


def test_handles_edge_case_documents(odd_documents):
    fingerprinted_df = fingerprint_documents(odd_documents)
    rows = fingerprinted_df.select(
        "fingerprint",
        format_fingerprint(fingerprinted_df.fingerprint).alias("text"),
        "rank",
    ).collect()
    assert (
        rows[1] == rows[2] == rows[3] == ([], "", "extra")
        and rows[5] == rows[6] != rows[7] == rows[8]
    )
    assert rows[4].fingerprint[-1].position >= 180_000 - 8
    assert rows[10].text == f"0:{rows[10].fingerprint[0].hash:X}"


def test_plan_has_no_python_udf_or_shuffle_and_empty_input_returns_no_rows(
    spark, capsys
):
    fingerprint_documents(spark.range(9).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
