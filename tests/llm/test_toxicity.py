"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up nonsense words."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from iqloom.llm.frames import sample_texts
from iqloom.llm.toxicity import fit_toxicity, nnpu_risk_gradient, score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

INSULTS = "grubnik snorflak blatzoid klumpox zürgel".split()


def labelled_text(seed: int) -> tuple[int, str]:
    """Generate a (doc_id, text) row that is toxic when the seed is a multiple of five."""
    rng = Random(seed)
    words = prose(seed, rng.randint(20, 150)).split()
    words += rng.sample(INSULTS, rng.randint(1, 3)) * (seed % 5 == 0)
    return seed, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    positive_df = documents(spark, map(labelled_text, range(0, 500, 5)))
    return fit_toxicity(
        positive_df, documents(spark, map(labelled_text, range(1500))), prior=0.2
    )


def test_classifies_held_out_texts_when_most_positives_are_unlabelled(spark, model):
    scored = score_toxicity(
        documents(spark, map(labelled_text, range(2000, 2500))), model
    ).collect()
    assert (
        np.mean([row.toxicity >= 0.5 for row in scored if row.doc_id % 5 == 0]) >= 0.98
    )
    assert np.mean([row.toxicity >= 0.5 for row in scored if row.doc_id % 5]) <= 0.01


def test_detects_single_uppercase_insult_at_end_of_long_text(spark, model):
    texts = ["calm " * 300_000, "calm " * 300_000 + "ZÜRGEL!"]
    clean_score, toxic_score = (
        row.toxicity
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_nnpu_gradient_reverses_when_clean_class_risk_is_negative():
    positive_weights = np.array([0.3, 0.0])
    unlabelled_weights = np.array([0.0, 1.0])
    assert np.sign(
        nnpu_risk_gradient(np.array([0.0, 0.0]), positive_weights, unlabelled_weights)
    ).tolist() == [-1, 1]
    assert np.sign(
        nnpu_risk_gradient(np.array([4.0, -4.0]), positive_weights, unlabelled_weights)
    ).tolist() == [1, -1]


def test_scores_and_fits_edge_case_documents(odd_documents, model):
    scored = score_toxicity(odd_documents, model).collect()
    assert [row.doc_id for row in scored] == [
        row[0] for row in EDGE_CASE_ROWS
    ] and scored[0].score == "extra"
    assert 0 < scored[1].toxicity == scored[2].toxicity < 0.5 and scored[7] == scored[8]
    refitted_model = fit_toxicity(
        odd_documents.filter("lang IN ('en', 'es')"), odd_documents, prior=0.3
    )
    assert all(
        0 <= row.toxicity <= 1
        for row in score_toxicity(odd_documents, refitted_model).collect()
    )


def test_score_falls_back_to_prior_without_positive_examples(spark):
    empty_df = documents(spark, [])
    unlabelled_df = documents(spark, [(1, "text")])
    prior_only_model = fit_toxicity(empty_df, unlabelled_df, prior=0.25)
    assert score_toxicity(
        unlabelled_df, prior_only_model
    ).first().toxicity == pytest.approx(0.25)
    assert score_toxicity(empty_df, prior_only_model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "string(id) AS body")
    sample = sorted(sample_texts(df, "id", "body", 40).collect())
    assert len(sample) == 40 and sample == sorted(
        sample_texts(df.repartition(3), "id", "body", 40).collect()
    )


def test_score_is_sigmoid_of_summed_distinct_word_weights(spark, model):
    weights = dict(zip(model.words.view(np.uint64).tolist(), model.weights))
    rows = [
        *map(labelled_text, range(3000, 3100)),
        (0, f"{prose(0, 50_000)} GRUBNIK, grubnik!"),
    ]
    hash_sets = (
        {
            xxhash.xxh3_64_intdigest(word.encode())
            for word in re.findall(r"\w+", text.lower())
        }
        for _, text in rows
    )
    margins = np.array(
        [
            model.bias + sum(weights.get(word_hash, 0) for word_hash in hashes)
            for hashes in hash_sets
        ]
    )
    scores = [
        row.toxicity for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))
