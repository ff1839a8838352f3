"""Test approximate percentiles against exact ranks in the fully sorted values."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from iqloom.operators.profiles import power_quantiles
from iqloom.plans import samples, training
from iqloom.plans.shared_sql import MODEL_INPUTS, USABLE_SAMPLES_CTE
from tests.support import run_sql

POWERS_SQL = (
    f"WITH {USABLE_SAMPLES_CTE} SELECT stream_id, i * i + q * q AS x FROM usable"
)
DELAYS_SQL = "SELECT stream_id, epoch_us(received_at) - epoch_us(ts) AS x FROM (SELECT DISTINCT * FROM stream_samples)"
FEATURES_SQL = f"""
    SELECT modulation_type, feature, x FROM feature_rows UNPIVOT (x FOR feature IN ({MODEL_INPUTS}))
    WHERE isfinite(x) AND modulation_type IN ('BPSK', 'QPSK', '16-QAM')
"""


def assert_within_rank_error(actual, percent, sorted_values):
    assert actual in sorted_values
    assert (
        bisect_left(sorted_values, actual)
        <= (percent / 100 + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, actual)
        >= (percent / 100 - 0.001) * len(sorted_values) - 1
    )


@pytest.mark.parametrize("tables", ["awkward_folder", "recorded_folder"])
@pytest.mark.parametrize(
    "query, values, n_percents",
    [
        pytest.param(samples.stream_power_quantiles, POWERS_SQL, 5, id="power"),
        pytest.param(samples.sample_delay_quantiles, DELAYS_SQL, 3, id="delay"),
        pytest.param(training.feature_quantiles, FEATURES_SQL, 7, id="features"),
    ],
)
def test_percentiles_are_within_rank_error_and_counts_are_exact(
    spark, request, tables, query, values, n_percents
):
    folder = request.getfixturevalue(tables)
    grouped = run_sql(
        folder,
        f"SELECT * EXCLUDE (x), list(x ORDER BY x) xs FROM ({values}) WHERE x = x GROUP BY ALL",
    )
    key_columns = grouped.column_names[:-1]
    values_by_key = {
        tuple(row[name] for name in key_columns): row["xs"]
        for row in grouped.to_pylist()
    }
    rows = query(spark, folder).collect()
    assert (
        len({row[: len(key_columns) + 1] for row in rows})
        == len(rows)
        == len(values_by_key) * n_percents
    )
    for row in rows:
        sorted_values = values_by_key[row[: len(key_columns)]]
        assert row[len(key_columns) + 1] == len(sorted_values)
        assert_within_rank_error(row[-1], row.percent, sorted_values)
        if "n_late" in row:
            assert row.n_late == sum(delay > 15_000_000 for delay in sorted_values)


def test_rank_error_bound_holds_for_stream_much_larger_than_sketch(spark):
    size = 400_000
    samples_df = spark.range(size).selectExpr(
        "1L stream_id", "id sample_idx", f"float(id * 7919 % {size}) i", "0F q"
    )
    sorted_powers = np.arange(size, dtype=float) ** 2
    for row in power_quantiles(samples_df).collect():
        assert row.n_samples == size
        assert_within_rank_error(row.sample_power, row.percent, sorted_powers)
