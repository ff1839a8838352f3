"""Fit a random forest on enough random rows to span several tasks. Uses a single core when run as a script."""

from iqloom.constants import LABEL, MODEL_INPUTS
from iqloom.ml.ensemble import Ensemble
from iqloom.ml.learners import RandomForest
from iqloom.session import build_session


def predict_with_random_forest(spark) -> str:
    feature_exprs = (f"hash(id, '{name}') / 1e9 AS {name}" for name in MODEL_INPUTS)
    df = spark.range(30_000).selectExpr(
        "id", *feature_exprs, f"string(pmod(hash(id), 3)) AS {LABEL}"
    )
    scored_df = Ensemble.fit(
        df, ["id"], "iq", [RandomForest(n_trees=5, max_depth=4)]
    ).score(df, "iq")
    return "".join(row.rf_pred for row in scored_df.select("rf_pred").collect())


if __name__ == "__main__":
    print(predict_with_random_forest(build_session("local[1]")))
