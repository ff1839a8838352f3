"""Jobs that build, load and preprocess feature tables. Each published feature table records its `profile`."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from iqloom.catalogue import Catalogue
from iqloom.constants import BIT_PROFILE, IQ_PROFILE, LABEL, MODEL_INPUTS
from iqloom.functions.demodulation import Receiver
from iqloom.jobs.ingest import screen_folder
from iqloom.ml.dataset import has_finite_inputs
from iqloom.ml.scaling import KernelMap, ScalerStats
from iqloom.operators.features import bit_feature_table, build_iq_feature_table
from iqloom.operators.joins import broadcast_if_small
from iqloom.operators.shaped import shaped_features
from iqloom.sources.capture_files import CaptureFolder
from iqloom.sources.feature_csv import LINE_KEY, parse_feature_lines, write_feature_csv
from iqloom.sources.table import Table
from iqloom.sources.versions import VersionLog
from iqloom.sources.workspace import materialize


def extract_bit_features(
    files: CaptureFolder, receiver: Receiver, output: str, strict: bool = False
) -> DataFrame:
    """Write a capture folder's bit-profile `features` as CSV and its rejected files to `quarantine`."""

    def compute_features(captures: DataFrame) -> DataFrame:
        # Rejected signals have no label or samples, so any scheme works as a placeholder.
        return bit_feature_table(
            captures.fillna(receiver.catalogue.names[0], LABEL), receiver, "status"
        )

    write_options = {"file_format": "csv", "properties": {"profile": BIT_PROFILE}}
    return screen_folder(
        files,
        receiver.catalogue,
        output,
        "features",
        strict,
        compute_features,
        **write_options,
    )


def extract_shaped_features(
    recordings: DataFrame, catalogue: Catalogue, output: str, synchronise: bool = False
) -> DataFrame:
    """Export the bit-profile `features` of pulse-shaped recordings and write skipped recordings to `quarantine`.

    Returns the feature rows with their `recording_id`, which the twelve-column export omits.
    """
    results = materialize(shaped_features(recordings, catalogue, synchronise))
    skipped = results.filter("reason IS NOT NULL").select("recording_id", "reason")
    Table(recordings.sparkSession, f"{output}/quarantine").replace(skipped)
    features = results.filter("reason IS NULL").drop("reason")
    write_feature_csv(features, f"{output}/features", BIT_PROFILE)
    return features


def build_iq_features(
    captures: DataFrame, receiver: Receiver, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite `features` with the I/Q-profile features of all valid captures."""
    table = Table(captures.sparkSession, f"{output}/features")
    return table.replace(
        build_iq_feature_table(captures, receiver),
        file_format,
        properties={"profile": IQ_PROFILE},
    )


def refresh_iq_features(
    captures: DataFrame, receiver: Receiver, output: str
) -> DataFrame:
    """Append I/Q-profile features for captures not yet in `features`, tagged with this run's `run_no`.

    The anti-join that finds new captures uses only the id columns, which keeps the samples out of that shuffle.
    """
    table = Table(captures.sparkSession, f"{output}/features")
    run_no = 1
    if table.exists():
        if table.properties().get("profile") != IQ_PROFILE:
            raise ValueError(f"{table.path} doesn't hold {IQ_PROFILE!r} features")
        new_ids = (
            captures.select("capture_id")
            .distinct()
            .join(table.read(), "capture_id", "left_anti")
        )
        captures = captures.join(
            broadcast_if_small(materialize(new_ids)), "capture_id", "left_semi"
        )
        run_no = table.version() + 2
    table.append(
        build_iq_feature_table(captures, receiver).withColumn("run_no", lit(run_no)),
        {"profile": IQ_PROFILE},
    )
    return table.read()


def load_feature_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse CSV lines once into the `lines` table and write malformed lines to `quarantine`."""
    spark = lines.sparkSession
    parsed = parse_feature_lines(lines).withColumn(
        "line_text", when(~col("valid"), col("line_text"))
    )
    stored = Table(spark, f"{output}/lines").replace(parsed)
    Table(spark, f"{output}/quarantine").replace(
        stored.filter(~col("valid")).select(*LINE_KEY, "line_text")
    )
    return stored.drop("line_text")


def normalize_features(features: DataFrame, output: str) -> DataFrame:
    """Scale rows with all-finite inputs and write them to `normalized`, with `ScalerStats` in the table properties."""
    valid_rows = features.filter(has_finite_inputs())
    scaler = ScalerStats.fit(valid_rows)
    properties = {"inputs": MODEL_INPUTS, "scaling": asdict(scaler)}
    return Table(features.sparkSession, f"{output}/normalized").replace(
        scaler.apply(valid_rows), properties=properties
    )


def map_to_kernel_space(features: DataFrame, output: str) -> DataFrame:
    """Return rows with all-finite inputs plus a `mapped` column, and save the fitted `KernelMap` to `kernel_map`."""
    valid_rows = features.filter(has_finite_inputs())
    kernel_map = KernelMap.fit(valid_rows)
    version_log = VersionLog(features.sparkSession, f"{output}/kernel_map")
    version_log.publish(version_log.upcoming(), asdict(kernel_map))
    return valid_rows.withColumn("mapped", kernel_map.apply(array(*MODEL_INPUTS)))
