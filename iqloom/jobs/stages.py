"""End-to-end pipeline from raw files to live reports, in five stages that can be resumed or run individually."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from iqloom.constants import CAPTURE_KEY, LABEL
from iqloom.jobs.features import build_iq_features
from iqloom.jobs.ingest import merge_folder, store_captures
from iqloom.jobs.scoring import classify_and_verify
from iqloom.jobs.training import Training, train_and_evaluate
from iqloom.ml.ensemble import PREDICTION_COLUMN
from iqloom.ml.store import ModelStore
from iqloom.operators.chunks import attach_transmissions
from iqloom.operators.votes import SELECTION_COLUMN
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.sources.versions import VersionLog
from iqloom.streaming.monitor import start_monitor

STAGES = ("ingest", "features", "train", "verify", "monitor")


class PipelineStages:
    """Runs the pipeline. Each stage reads upstream results from `output` and records its completion there."""

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        training_config: Training = Training(n_folds=0),
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.output = output
        self.training = training_config
        self.models = ModelStore(self.spark, f"{output}/models")

    def run_all(self) -> DataFrame:
        """Run the unfinished stages in order and return the `summary`. Stops at the first failure."""
        for stage in STAGES:
            if not self.is_finished(stage):
                self.run(stage)
        return self.summary()

    def run(self, stage: str) -> None:
        """Run one stage, even if it has already finished. This invalidates all downstream stages."""
        handlers = dict(
            zip(
                STAGES,
                (
                    self._ingest,
                    self._features,
                    self._train,
                    self._verify,
                    self._monitor,
                ),
            )
        )
        logging.getLogger(__name__).info("running stage %s", stage)
        upstream_versions = self._basis(stage)
        handlers[stage]()
        run_log = self._runs(stage)
        run_log.publish(run_log.upcoming(), {"basis": upstream_versions})

    def is_finished(self, stage: str) -> bool:
        run_log = self._runs(stage)
        return run_log.latest() is not None and run_log.record()[
            "basis"
        ] == self._basis(stage)

    def summary(self) -> DataFrame:
        """Return each stage's output row count and, from training onwards, its accuracy on verifiable predictions."""
        null_boolean = lit(None).cast("boolean")
        selection_correct = when(
            self.inputs.catalogue.contains(LABEL), col(SELECTION_COLUMN) == col(LABEL)
        )
        comparisons = attach_transmissions(
            self._table("comparisons").read(), self.inputs.read("transmissions")
        )
        stage_outputs = (
            (self._table("captures").read(), null_boolean),
            (self._table("features").read(), null_boolean),
            (
                self._table("predictions").read(),
                when(col("split") == "test", col(PREDICTION_COLUMN) == col(LABEL)),
            ),
            (comparisons, when(col("is_selected"), selection_correct)),
            (
                self._table(f"{self._monitor_folder()}/history").read(),
                selection_correct,
            ),
        )
        stage_summaries = (
            df.agg(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                count("*").alias("n_rows"),
                avg(is_correct.cast("double")).alias("accuracy"),
            )
            for stage_no, (stage, (df, is_correct)) in enumerate(
                zip(STAGES, stage_outputs), start=1
            )
        )
        return reduce(DataFrame.union, stage_summaries)

    def _ingest(self) -> None:
        if self.inputs.has("captures") and not self._table("captures").exists():
            store_captures(self.inputs.read("captures"), self.output)
        merge_folder(self.inputs.capture_folder(), self.inputs.catalogue, self.output)

    def _features(self) -> None:
        build_iq_features(
            self._table("captures").read(), self.inputs.receiver, self.output
        )

    def _train(self) -> None:
        features = self._table("features")
        train_and_evaluate(
            features.read(),
            CAPTURE_KEY,
            features.properties()["profile"],
            self.output,
            self.training,
        )

    def _verify(self) -> None:
        samples = self.inputs.read("stream_samples")
        transmissions = self.inputs.read("transmissions")
        verified = classify_and_verify(
            samples, transmissions, self.inputs.receiver, self.models.load()
        )
        self._table("comparisons").replace(verified)

    def _monitor(self) -> None:
        start_monitor(
            self.inputs, self.models.load(), f"{self.output}/{self._monitor_folder()}"
        ).wait()

    def _monitor_folder(self) -> str:
        """Return the monitor folder for the latest model version, so that a history never mixes two ensembles."""
        return f"monitor/models-{self.models.versions.latest()}"

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}")

    def _runs(self, stage: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.output}/stages/{stage}")

    def _basis(self, stage: str) -> list[int | None]:
        """Return the latest run version of each upstream stage."""
        return [
            self._runs(upstream).latest() for upstream in STAGES[: STAGES.index(stage)]
        ]
