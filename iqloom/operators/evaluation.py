"""Classification metrics. A null or unknown prediction always counts as incorrect.

Each metric scans its input once using partial aggregation; later steps process only a few rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from iqloom.constants import LABEL
from iqloom.functions.numeric import is_finite, ratio_or_zero, snr_band
from iqloom.functions.sql import literal

OTHER_LABEL = "other"


def is_correct(prediction_col: str) -> Column:
    """Return whether the prediction equals the label; false if either is null."""
    return F.expr(f"coalesce({prediction_col} = {LABEL}, false)")


def accuracy_aggregates(prediction_col: str, count_col: str = "n_rows") -> list[Column]:
    """Return aggregates for the labelled row count, `n_correct` and `accuracy` (null if the count is 0)."""
    n_rows = count(LABEL)
    n_correct = count_if(is_correct(prediction_col))
    return [
        n_rows.alias(count_col),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_rows).alias("accuracy"),
    ]


def with_empty_groups(df: DataFrame, dimensions: Mapping[str, Sequence]) -> DataFrame:
    """Append a null-filled row for every combination of dimension values, so that `groupBy` includes empty groups."""
    grid = df.sparkSession.range(1, numPartitions=1).drop("id")
    for dimension, values in dimensions.items():
        grid = grid.selectExpr("*", f"explode({literal(list(values))}) AS {dimension}")
    return df.unionByName(grid, allowMissingColumns=True)


def unpivot_predictions(
    df: DataFrame, model_cols: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot to one `prediction` per input row and `model`. `model_cols` maps model names to prediction columns."""
    renamed = df.select(
        *id_cols, *(col(column).alias(model) for model, column in model_cols.items())
    )
    return renamed.unpivot(list(id_cols), list(model_cols), "model", "prediction")


def model_accuracy(
    df: DataFrame, model_cols: Mapping[str, str], count_col: str = "n_rows"
) -> DataFrame:
    """Compute the accuracy and null prediction count of each model."""
    n_abstained = (count(LABEL) - count("prediction")).alias("n_abstained")
    return (
        with_empty_groups(
            unpivot_predictions(df, model_cols, LABEL), {"model": model_cols}
        )
        .groupBy("model")
        .agg(*accuracy_aggregates("prediction", count_col), n_abstained)
        .select("model", count_col, "n_correct", "n_abstained", "accuracy")
    )


def accuracy_by_snr(
    df: DataFrame, prediction_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Compute accuracy per true label and true SNR band."""
    grouped = df.filter(is_finite("snr_db")).groupBy(
        LABEL, snr_band("snr_db").alias("snr_band")
    )
    return grouped.agg(*accuracy_aggregates(prediction_col, count_col))


def class_scores(
    df: DataFrame, prediction_col: str, labels: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each label in `labels`. Division by zero yields 0."""
    summary_exprs = [
        f"""{label} AS scheme,
            count_if({LABEL} = {label}) AS support,
            count_if({prediction_col} = {label}) AS n_predicted,
            count_if({LABEL} = {label} AND {prediction_col} = {label}) AS n_correct"""
        for label in map(literal, labels)
    ]
    return _aggregate_summaries(df, summary_exprs).withColumns(
        {
            "precision": ratio_or_zero("n_correct", "n_predicted"),
            "recall": ratio_or_zero("n_correct", "support"),
            "f1": ratio_or_zero("2 * n_correct", "n_predicted + support"),
        }
    )


def classification_report(
    df: DataFrame, prediction_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return per-label scores plus `macro avg`, `weighted avg` and `accuracy` rows, keyed by `row_label`."""
    # Every report row is a weighted mean, and each label contributes to four of them.
    contributions = """stack(4,
        scheme,         1L,      precision,           recall,            f1,
        'macro avg',    1L,      precision,           recall,            f1,
        'weighted avg', support, precision * support, recall * support,  f1 * support,
        'accuracy',     support, double(n_correct),   double(n_correct), double(n_correct)
    ) AS (row_label, weight, precision, recall, f1)"""
    means = (
        ratio_or_zero(f"sum({metric})", "sum(weight)").alias(metric)
        for metric in ("precision", "recall", "f1")
    )
    return (
        class_scores(df, prediction_col, labels)
        .selectExpr("support", contributions)
        .groupBy("row_label")
        .agg(*means, F.sum("support").alias("support"))
    )


def confusion_matrix(
    df: DataFrame,
    model_cols: Mapping[str, str],
    labels: Sequence[str],
    count_col: str = "n_rows",
) -> DataFrame:
    """Compute each model's confusion matrix, including empty cells. Predictions outside `labels` count as `other`."""
    prediction = col("prediction")
    predictions = unpivot_predictions(df, model_cols, LABEL).withColumns(
        {
            "true_scheme": col(LABEL),
            "predicted": when(prediction.isin(*labels), prediction).otherwise(
                OTHER_LABEL
            ),
        }
    )
    dimensions = {
        "model": model_cols,
        "true_scheme": labels,
        "predicted": [*labels, OTHER_LABEL],
    }
    cells = (
        with_empty_groups(predictions, dimensions)
        .groupBy(*dimensions)
        .agg(count(LABEL).alias(count_col))
    )
    n_true = F.sum(count_col).over(Window.partitionBy("model", "true_scheme"))
    return cells.withColumn("share", try_divide(count_col, n_true))


def model_agreement(
    df: DataFrame, model_cols: Mapping[str, str], count_col: str = "n_rows"
) -> DataFrame:
    """Compute agreement and correctness counts for each model pair, over rows where both predictions are non-null."""

    def build_pair_summary(model_a: str, model_b: str) -> str:
        col_a = model_cols[model_a]
        col_b = model_cols[model_b]
        return f"""{literal(model_a)} AS model_a,
            {literal(model_b)} AS model_b,
            count({col_a}, {col_b}) AS {count_col},
            count_if({col_a} = {col_b}) AS n_agree,
            count_if({col_a} = {LABEL} AND {col_b} != {LABEL}) AS n_only_a,
            count_if({col_a} != {LABEL} AND {col_b} = {LABEL}) AS n_only_b,
            count_if({col_a} != {LABEL} AND {col_b} != {LABEL}) AS n_both_wrong"""

    pair_counts = _aggregate_summaries(
        df, [build_pair_summary(*pair) for pair in combinations(sorted(model_cols), 2)]
    )
    return pair_counts.withColumn("agreement", try_divide("n_agree", count_col))


def _aggregate_summaries(df: DataFrame, summary_exprs: Sequence[str]) -> DataFrame:
    """Return one row per list of aliased SQL aggregates, even if `df` is empty."""
    structs = ", ".join(f"struct({expr})" for expr in summary_exprs)
    return df.selectExpr(f"array({structs}) AS summaries").selectExpr(
        "inline(summaries)"
    )
