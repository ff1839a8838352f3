"""Test column functions against hand-computed values and mathematical identities."""

import sys
import time
from dataclasses import replace
from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from iqloom.catalogue import MAX_SCHEMES, Catalogue, Scheme
from iqloom.constants import MODEL_INPUTS, SCHEME_NAMES
from iqloom.functions.demodulation import Receiver
from iqloom.functions.names import build_capture_key, parse_capture_key
from iqloom.functions.spectrum import magnitude_spectrum, signal_features
from iqloom.functions.sql import literal
from iqloom.functions.text import format_fixed_point
from iqloom.functions.voting import majority
from iqloom.operators.captures import resize_arrays
from iqloom.operators.features import with_iq_features
from iqloom.sources.inputs import Inputs


def signals(spark, *sequences):
    rows = [
        ([complex(z).real for z in values], [complex(z).imag for z in values])
        for values in sequences
    ]
    return spark.createDataFrame(rows, "i array<double>, q array<double>")


@pytest.mark.parametrize(
    "samples, expected",
    [
        (
            [0, 0, 0, 1],
            [0.25, 0.1875, 1.154701, -0.666667, 1, 1.386294, 0.25, 1, 13.9794],
        ),
        ([0, 1, 0, 1], [0.5, 0.25, 0, -2, 1, 0.693147, 0.5, 2, 16.9897]),
        ([1, 1, 0, 0], [0.5, 0.25, 0, -2, 1.207107, 1.084392, 0.5, 2, 16.9897]),
        ([1, 1, 1, 1], [1, 0, None, None, 1, 0, 1, 4, 20]),
        ([0, 0, 0, 0], [0, 0, None, None, 0, None, 0, 0, None]),
        ([1, 1j, -1, -1j], [0, 0.5, 0, -1, 1, 0, 1, 4, 20]),
        (
            [1 + 2j, 3 - 4j, 0, -1 + 1j],
            [0.75, 2.1875, 0.434651, -1.154286, 5.304679, 1.321024, 8, 32, 29.0309],
        ),
        ([], [None] * 9),
    ],
)
def test_iq_features_of_short_signals(spark, samples, expected):
    actual = with_iq_features(signals(spark, samples)).select(*MODEL_INPUTS).first()
    assert list(actual) == pytest.approx(expected, abs=1e-6)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.complex_numbers(max_magnitude=1024, width=64), min_size=1),
        min_size=5,
        max_size=20,
    )
)
def test_spectrum_preserves_energy_and_has_bounded_entropy(spark, sequences):
    spectra_df = signals(spark, *sequences).select(
        magnitude_spectrum("i", "q"), signal_features("i", "q")
    )
    for magnitudes, features in spectra_df.collect():
        assert np.square(magnitudes).sum() == pytest.approx(
            len(magnitudes) * features.energy
        )
        assert (features.spectral_entropy is None) == (features.energy == 0)
        assert 0 <= (features.spectral_entropy or 0) <= np.log(len(magnitudes)) + 1e-12


def test_qpsk_decisions_bits_and_errors(spark, catalogue):
    receiver = Receiver(catalogue, samples_per_symbol=1)
    df = signals(spark, [0.9 + 0.8j, -0.7 + 0.6j, -1 - 0.9j, 0.6 - 0.8j])
    decisions, bits, differential_bits, errors = (
        df.selectExpr("*", "'QPSK' AS scheme", "array(0, 1, 3, 3) AS truth")
        .select(
            receiver.decisions("i", "q", "scheme"),
            receiver.bits("i", "q", "scheme"),
            replace(receiver, differential=True).bits("i", "q", "scheme"),
            receiver.errors("i", "q", "truth", "scheme"),
        )
        .first()
    )
    assert decisions == ([0, 1, 2, 3], [0, 1, 3, 2])
    assert bits == [0, 0, 0, 1, 1, 1, 1, 0]
    assert differential_bits == [0, 0, 0, 1, 0, 1, 0, 1]
    assert errors.asDict() == {
        "n_bits": 8,
        "bit_errors": 1,
        "ber": 0.125,
        "ser": 0.25,
        "raw_ber": 0.75,
    }


def test_catalogue_supports_custom_schemes(spark, catalogue):
    phase_indices = np.arange(8, dtype=np.int32)
    eight_psk = Scheme(
        "8-PSK",
        3,
        3,
        np.exp(2j * np.pi * phase_indices / 8),
        phase_indices ^ (phase_indices >> 1),
    )
    receiver = Receiver(Catalogue((*catalogue, eight_psk)))
    df = signals(spark, np.repeat(eight_psk.points, 4))
    labelled_df = df.withColumns(
        {"scheme": lit("8-PSK"), "truth": lit(eight_psk.symbols.tolist())}
    )
    *standard_results, custom_result = labelled_df.select(
        receiver.sweep("i", "q", "truth", "scheme")
    ).first()[0]
    assert (custom_result.scheme, custom_result.ber, custom_result.throughput) == (
        "8-PSK",
        0,
        24_000,
    )
    assert [result.throughput for result in standard_results] == [8_000, 16_000, 32_000]
    assert all(result.ber > 0 for result in standard_results)


def test_standard_catalogue_matches_recorded_catalogue(
    spark, catalogue, recorded_folder
):
    for built, loaded in zip(
        catalogue, Inputs(spark, recorded_folder).catalogue, strict=True
    ):
        assert (built.name, built.index, built.bits_per_symbol) == (
            loaded.name,
            loaded.index,
            loaded.bits_per_symbol,
        )
        assert built.symbols.tolist() == loaded.symbols.tolist()
        assert built.points == pytest.approx(loaded.points, abs=1e-15)


def test_rejects_oversized_catalogue(spark):
    with pytest.raises(ValueError, match="catalogue"):
        Catalogue.from_table(spark.range(MAX_SCHEMES + 1))


@pytest.mark.parametrize("n_voters", [1, 3, 4])
def test_majority_vote_for_all_combinations(spark, n_voters):
    vote_columns = [f"vote{index}" for index in range(n_voters)]
    combinations = list(product([*SCHEME_NAMES, None], repeat=n_voters))
    votes_df = spark.createDataFrame(
        combinations, ", ".join(f"{name} string" for name in vote_columns)
    )
    for *votes, winner in votes_df.select("*", majority(vote_columns)).collect():
        assert winner == max(sorted(filter(None, votes)), key=votes.count, default=None)


def test_resize_arrays_truncates_pads_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [([1, 0],), ([1, 0, 1, 1, 1],), ([],), (None,)], "bits array<int>"
    )
    resized_df = resize_arrays(df, {"bits": 4})
    assert [row.bits for row in resized_df.collect()] == [
        [1, 0, 0, 0],
        [1, 0, 1, 1],
        [0, 0, 0, 0],
        None,
    ]
    assert resize_arrays(resized_df, {"bits": 4}).collect() == resized_df.collect()


@pytest.mark.parametrize("places", [0, 2, 4])
def test_format_fixed_point_matches_printf(spark, places):
    values = [
        -0.0,
        -1e-9,
        32_000.0,
        *(k / n for n in (2, 8, 32, 160, 200, 20_000) for k in range(-200, 700)),
    ]
    large = (
        1e9,
        2.0**36,
        1e14,
        1e15,
        2.0**53,
        2.0**63,
        1e22,
        1e23,
        1.5e300,
        sys.float_info.max,
    )
    values += [
        sign * (base + delta)
        for sign in (1, -1)
        for base in large
        for delta in (0, 0.09375, 0.125, 1.5, 0.999)
    ]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    for value, formatted in df.select(
        "x", format_fixed_point(col("x"), places)
    ).collect():
        assert formatted == f"{value:.{places}f}"


def test_capture_key_round_trip(spark):
    key = build_capture_key(
        lit("16-QAM"), lit(7), lit(datetime.fromtimestamp(1_700_000_000, timezone.utc))
    )
    stem, parts = (
        spark.range(1).select(key, parse_capture_key(key, SCHEME_NAMES)).first()
    )
    assert stem == "16-QAM_7_1700000000000"
    assert parts == ("16-QAM", 7, 1_700_000_000_000)


def test_sql_literal_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "two\nlines",
        "π/2",
        "${x}",
        0.1,
        -1e-300,
        float("inf"),
        2**40,
        None,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
