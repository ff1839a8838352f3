"""Test that rank-order profiles match brute-force n-gram counting and identify the language of held-out texts."""

import pytest

from iqloom.llm.language import fit_language_profiles, identify_languages
from tests.llm import brute_force
from tests.llm.samples import SYLLABLES, documents, prose

TRAINING_ROWS = [
    (n, prose(n, 150, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
]


def predict_languages(spark, texts, profiles, **options):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), profiles, **options
    )
    return predictions_df.select("lang_pred", "lang_score").collect()


def test_scores_match_out_of_place_distances(spark):
    lang_profiles = {
        lang: brute_force.ngram_profile(
            [row[1] for row in TRAINING_ROWS if row[2] == lang], 120
        )
        for lang in SYLLABLES
    }
    texts = [prose(-n, n, lang) for n, lang in enumerate([*SYLLABLES] * 5, 1)] + [
        "Q",
        "ING—ÜBER 12th, a_b!",
    ]
    predictions = predict_languages(
        spark,
        texts,
        fit_language_profiles(documents(spark, TRAINING_ROWS), 120),
        document_size=50,
    )
    for text, (lang, score) in zip(texts, predictions):
        profile = brute_force.ngram_profile([text], 50)
        distance, nearest = min(
            (brute_force.out_of_place_distance(profile, ngrams, 120), name)
            for name, ngrams in lang_profiles.items()
        )
        assert (lang, score) == (
            nearest,
            pytest.approx(1 - distance / (120 * len(profile))),
        )


def test_classifies_held_out_documents_by_full_text_and_scores_unknown_script_zero(
    spark,
):
    languages = [*SYLLABLES] * 25
    mostly_german = f"{prose(0, 2000)} {prose(0, 20_000, 'de')}"
    texts = [
        *(prose(100 + n, 8, lang) for n, lang in enumerate(languages)),
        mostly_german,
        "καλημέρα κόσμε",
    ]
    *predictions, unknown = predict_languages(
        spark, texts, fit_language_profiles(documents(spark, TRAINING_ROWS))
    )
    assert [row.lang_pred for row in predictions] == [*languages, "de"]
    assert min(row.lang_score for row in predictions) > 0.5 and unknown.lang_score == 0


def test_breaks_ties_alphabetically(spark):
    identical_profiles = fit_language_profiles(
        documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    )
    assert predict_languages(spark, ["same text"], identical_profiles) == [("aa", 1.0)]


def test_handles_edge_case_documents(odd_documents):
    rows = identify_languages(
        odd_documents, fit_language_profiles(odd_documents)
    ).collect()
    assert [
        row.lang_pred for row in rows
    ] == "en und und und en de de ru ru es en und".split()
    assert (rows[1].lang_score, rows[1].rank) == (0, "extra")


def test_handles_empty_input(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert (
        predict_languages(spark, ["text"], empty_profiles) == [("und", 0)]
        and predict_languages(spark, [], empty_profiles) == []
    )
