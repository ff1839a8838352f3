"""Helpers for fitting binary classifiers on cached NumPy blocks and converting the result to an MLlib model."""

import json
import math
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import ClassificationModel, Classifier
from pyspark.sql import DataFrame, Row, SparkSession

from iqloom.functions.arrow import as_matrix
from iqloom.sources.workspace import new_run_folder

# With more partitions than this, partial sums are first combined on the executors.
REDUCE_FAN_IN = 256


def to_matrix_blocks(examples: DataFrame, num_partitions: int) -> RDD:
    """Convert rows of `inputs` and a boolean `target` to (matrix, signs) blocks, with 1 for true and -1 for false."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signs = np.where(
                batch["target"].to_numpy(zero_copy_only=False), 1, -1
            ).astype(np.int8)
            yield pa.record_batch(
                {
                    "inputs": [as_matrix(batch["inputs"]).tobytes()],
                    "signs": [signs.tobytes()],
                }
            )

    def unpack(row: Row) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row.inputs).reshape(len(row.signs), -1), np.frombuffer(
            row.signs, np.int8
        )

    partitioned_df = (
        examples.repartition(num_partitions)
        if num_partitions > examples.rdd.getNumPartitions()
        else examples.coalesce(num_partitions)
    )
    return partitioned_df.mapInArrow(pack, "inputs binary, signs binary").rdd.map(
        unpack
    )


def total(blocks: RDD, map_fn: Callable[[tuple], np.ndarray]) -> np.ndarray:
    """Apply `map_fn` to every block and sum its fixed-size results in a single pass."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), REDUCE_FAN_IN)))
    return blocks.map(map_fn).treeReduce(add, depth)


def has_only_supported_params(classifier: Classifier, *supported_params: str) -> bool:
    """Return whether only `supported_params` and the standard column params are explicitly set."""
    column_params = {
        "featuresCol",
        "labelCol",
        "predictionCol",
        "rawPredictionCol",
        "probabilityCol",
    }
    return {param.name for param in classifier.params if classifier.isSet(param)} <= {
        *supported_params,
        *column_params,
    }


def build_model_metadata(spark: SparkSession, kind: str, uid: str, **entries) -> str:
    """Build the JSON metadata line for a saved model. `kind` is its class name relative to `org.apache.spark.ml`."""
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps({**header, "paramMap": {}, "defaultParamMap": {}, **entries})


def build_mllib_model(
    kind: type[ClassificationModel],
    classifier: Classifier,
    tables: dict[str, DataFrame],
    **dimensions: int,
) -> ClassificationModel:
    """Build the classifier's model by writing `tables` in MLlib's persistence format and loading the result.

    MLlib accepts fitted values only in that format.
    """
    spark = tables["data"].sparkSession
    model_dir = new_run_folder(spark, "model")
    param_map = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    metadata = build_model_metadata(
        spark,
        f"classification.{kind.__name__}",
        classifier.uid,
        paramMap=param_map,
        **dimensions,
    )
    spark.createDataFrame(pa.table({"value": [metadata]})).write.text(
        f"{model_dir}/metadata"
    )
    for name, df in tables.items():
        df.repartition(1).write.parquet(f"{model_dir}/{name}")
    return kind.load(model_dir)
