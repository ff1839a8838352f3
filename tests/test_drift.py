"""Tests that feature drift equals the exact Kolmogorov-Smirnov distance regardless of partitioning."""

import numpy as np
import pytest

from iqloom.operators.drift import feature_drift
from iqloom.operators.ordering import with_range_partition_id, with_running_total


@pytest.fixture
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def ks_distance(live: np.ndarray, train: np.ndarray) -> float:
    return max(
        abs(np.mean(live <= x) - np.mean(train <= x))
        for x in np.concatenate((live, train))
    )


def test_ks_distance_matches_brute_force(many_tasks):
    rng = np.random.default_rng(0)

    def sample_features(size: int, shift: float) -> np.ndarray:
        """Generate a continuous feature, a discrete feature that includes negative zero, and a constant feature."""
        return np.column_stack(
            (
                rng.normal(shift, 1, size),
                rng.normal(shift, 1, size).round(),
                np.ones(size),
            )
        )

    train = sample_features(700, 0)
    feature_cols = ["smooth", "steps", "flat"]
    periods = {
        "same": train,
        "up": sample_features(300, 0.5),
        "down": sample_features(90, -1),
        "apart": sample_features(9, -99),
        "one": train[:1],
    }
    live_rows = [
        (period, *row) for period, rows in periods.items() for row in rows.tolist()
    ]
    dfs = many_tasks.createDataFrame(
        live_rows, ["week", *feature_cols]
    ), many_tasks.createDataFrame(train.tolist(), feature_cols)
    actual = {
        row[:4]: row.ks_distance
        for row in feature_drift(*dfs, "week", feature_cols).collect()
    }
    expected = {
        (period, name, len(rows), 700): ks_distance(rows[:, col_idx], train[:, col_idx])
        for period, rows in periods.items()
        for col_idx, name in enumerate(feature_cols)
    }
    assert actual == pytest.approx(expected, abs=1e-12) and {0, 1} <= set(
        actual.values()
    )


def test_empty_training_data_returns_null_distance_and_empty_live_data_returns_no_rows(
    spark,
):
    df = spark.range(3).selectExpr("'a' AS week", "double(id) AS x")
    assert feature_drift(df, df.limit(0), "week", ["x"]).collect() == [
        ("a", "x", 3, 0, None)
    ]
    assert feature_drift(df.limit(0), df, "week", ["x"]).collect() == []


def test_running_total_over_skewed_key_uses_balanced_range_partitions(many_tasks):
    partitioned_df = with_range_partition_id(
        many_tasks.range(8000).selectExpr("'only' AS key", "pow(id, 9) AS x", "id"),
        "key",
        "x",
    )
    assert (
        max(count for _, count in partitioned_df.groupBy("range").count().collect())
        < 1500
    )
    totals_df = with_running_total(partitioned_df, ["key"], "x", "id").select(
        "id", "running_id", "n_id"
    )
    assert sorted(totals_df.collect()) == [
        (n, n * (n + 1) // 2, 7999 * 4000) for n in range(8000)
    ]
