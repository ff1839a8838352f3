"""Command-line interface: `python -m iqloom COMMAND INPUT OUTPUT`."""

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from iqloom.constants import BIT_PROFILE, IQ_PROFILE
from iqloom.functions.filters import MATCHED_TAPS, root_raised_cosine
from iqloom.jobs import features, ingest, scoring
from iqloom.jobs.stages import STAGES, PipelineStages
from iqloom.jobs.training import Training, train_and_evaluate
from iqloom.ml.ensemble import Ensemble
from iqloom.ml.store import ModelStore
from iqloom.ml.validation import N_FOLDS
from iqloom.plans import (
    captures,
    demodulation,
    files,
    link,
    samples,
    serving,
    training,
    votes,
)
from iqloom.session import build_session
from iqloom.sources.feature_csv import LINE_KEY, read_lines, write_feature_csv
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.streaming import chunks as chunk_streams
from iqloom.streaming import votes as vote_streams
from iqloom.streaming.folder import start_folder_watch
from iqloom.streaming.job import Pace
from iqloom.streaming.monitor import MONITOR_TABLES, start_monitor, start_verifier

QUERIES = {
    name: query
    for module in (
        captures,
        demodulation,
        files,
        link,
        samples,
        serving,
        training,
        votes,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "folder": start_folder_watch,
    "chunks": chunk_streams.start_chunking_by_count,
    "windows": chunk_streams.start_chunking_by_time,
    "features": chunk_streams.start_chunk_features,
    "decisions": vote_streams.start_chunk_decisions,
    "board": vote_streams.start_status_board,
    "accuracy": vote_streams.start_accuracy_windows,
    "history": vote_streams.start_metric_history,
    "reports": vote_streams.start_vote_reports,
    "verify": start_verifier,
}
MODEL_STREAMS = {"classify": chunk_streams.start_classifier, "monitor": start_monitor}
STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("iqloom").setLevel(logging.INFO)
    args.run(
        Inputs(
            spark or build_session(args.master),
            args.input,
            **_get_receiver_options(args),
        ),
        args,
    )


def _run_all(inputs: Inputs, args: Namespace) -> None:
    """Ingest, extract features, train, verify and monitor; finished stages are skipped."""
    stages = PipelineStages(inputs, args.output, Training(n_folds=args.folds))
    if args.stage:
        stages.run(args.stage)
    else:
        stages.run_all().orderBy("stage_no").show()


def _validate(inputs: Inputs, args: Namespace) -> None:
    """Validate every file in a capture folder."""
    audit_df = ingest.validate_folder(
        inputs.capture_folder(), inputs.catalogue, args.output
    )
    audit_df.groupBy("kind", "status").count().orderBy("kind", "status").show()


def _ingest(inputs: Inputs, args: Namespace) -> None:
    """Ingest a capture folder into a table and quarantine invalid files."""
    ingest.ingest_folder(
        inputs.capture_folder(), inputs.catalogue, args.output, args.strict
    )


def _merge(inputs: Inputs, args: Namespace) -> None:
    """Upsert a capture folder into the stored captures."""
    ingest.merge_folder(inputs.capture_folder(), inputs.catalogue, args.output).groupBy(
        "outcome"
    ).count().show()


def _archive(inputs: Inputs, args: Namespace) -> None:
    """Store every stream chunk as a labelled capture."""
    ingest.archive_chunks(
        inputs.read("stream_samples"), inputs.read("transmissions"), args.output
    )


def _export_metadata(inputs: Inputs, args: Namespace) -> None:
    """Write the sidecar fields of the stored captures as CSV."""
    ingest.export_metadata(inputs.read("captures"), args.output)


def _bit_features(inputs: Inputs, args: Namespace) -> None:
    """Write the bit-profile feature table of a capture folder as CSV."""
    features.extract_bit_features(
        inputs.capture_folder(), inputs.receiver, args.output, args.strict
    )


def _shaped_features(inputs: Inputs, args: Namespace) -> None:
    """Write the bit-profile training CSV using per-recording receiver settings."""
    features.extract_shaped_features(
        inputs.read("shaped_captures"), inputs.catalogue, args.output, args.synchronise
    )


def _iq_features(inputs: Inputs, args: Namespace) -> None:
    """Incrementally add missing captures to the I/Q-profile feature table."""
    features.refresh_iq_features(inputs.read("captures"), inputs.receiver, args.output)


def _export_features(inputs: Inputs, args: Namespace) -> None:
    """Write the published feature table INPUT as twelve-column CSV files in OUTPUT."""
    feature_table = Table(inputs.spark, args.input)
    write_feature_csv(
        feature_table.read(), args.output, feature_table.properties()["profile"]
    )


def _train(inputs: Inputs, args: Namespace) -> None:
    """Train, test and save the ensemble. INPUT is a published feature table, or twelve-column CSV files."""
    feature_table = Table(inputs.spark, args.input)
    profile = (
        feature_table.properties()["profile"]
        if feature_table.exists()
        else args.profile
    )
    if feature_table.exists() and "capture_id" in feature_table.read().columns:
        features_df = feature_table.read()
        key_cols = ["capture_id"]
    elif profile:
        lines_df = features.load_feature_lines(
            read_lines(inputs.spark, args.input), args.output
        )
        features_df = lines_df.filter("valid").drop("valid")
        key_cols = LINE_KEY
    else:
        raise SystemExit(
            "CSV files don't say which features they hold; name their --profile"
        )
    train_and_evaluate(
        features_df, key_cols, profile, args.output, Training(n_folds=args.folds)
    )
    Table(inputs.spark, f"{args.output}/test_report").read().show()


def _score(inputs: Inputs, args: Namespace) -> None:
    """Classify the stored captures with saved models."""
    scoring.score_captures(
        inputs.read("captures"), _load_ensemble(inputs, args), args.output, args.format
    )


def _stream(inputs: Inputs, args: Namespace) -> None:
    """Run or resume a streaming job. SIGINT or SIGTERM stops it after the current micro-batch."""
    trigger = Pace(args.every, args.max_files)
    if args.job in MODEL_STREAMS:
        paths = {
            name: getattr(args, name)
            for name in MONITOR_TABLES
            if args.job == "monitor"
        }
        job = MODEL_STREAMS[args.job](
            inputs, _load_ensemble(inputs, args), args.output, trigger, **paths
        )
    else:
        job = STREAMS[args.job](inputs, args.output, trigger)
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in STOP_SIGNALS
    }
    try:
        job.wait(stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _query(inputs: Inputs, args: Namespace) -> None:
    """Publish the result of a predefined query as the table OUTPUT."""
    Table(inputs.spark, args.output).replace(
        QUERIES[args.name](inputs.spark, inputs.folder), args.format
    ).show()


def _get_receiver_options(args: Namespace) -> dict:
    """Return the receiver options, or an empty dict for commands that don't accept them."""
    if "pulse" not in args:
        return {}
    taps_by_pulse = {
        None: (),
        "held": MATCHED_TAPS,
        "rrc": root_raised_cosine(args.roll_off, args.pulse_symbols),
    }
    return {
        "taps": taps_by_pulse[args.pulse],
        "offset": args.offset,
        "differential": args.differential,
    }


def _load_ensemble(inputs: Inputs, args: Namespace) -> Ensemble:
    ensemble = ModelStore(inputs.spark, args.models or f"{args.output}/models").load()
    return ensemble.for_any_profile() if args.any_profile else ensemble


def _build_parser() -> ArgumentParser:
    options = {
        "--strict": {
            "action": "store_true",
            "help": "fail if a signal lacks its sidecar or truth file",
        },
        "--stage": {"choices": STAGES, "help": "run only this stage, finished or not"},
        "--folds": {
            "type": int,
            "help": "folds of cross-validation, or 0 for none (default: %(default)s)",
        },
        "--profile": {
            "choices": (IQ_PROFILE, BIT_PROFILE),
            "help": "the feature profile of CSV files",
        },
        "--models": {"help": "the model store (default: OUTPUT/models)"},
        "--any-profile": {
            "action": "store_true",
            "help": "serve models that were trained on another profile",
        },
        "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
        "--every": {
            "help": 'keep running at this interval, such as "15 seconds" (default: catch up and end)'
        },
        "--max-files": {"type": int, "help": "files of each feed per batch"},
        "--pulse": {
            "choices": ("held", "rrc"),
            "help": "filter for held symbols or root-raised-cosine pulses",
        },
        "--roll-off": {
            "type": float,
            "default": 0.35,
            "help": "of an rrc pulse (default: %(default)s)",
        },
        "--pulse-symbols": {
            "type": int,
            "default": 11,
            "help": "length of an rrc pulse (default: %(default)s)",
        },
        "--offset": {
            "type": int,
            "default": 0,
            "help": "the sample at which the first symbol or pulse starts",
        },
        "--differential": {
            "action": "store_true",
            "help": "read each symbol from the step between two points",
        },
        "--synchronise": {
            "action": "store_true",
            "help": "recover each recording's clock, gain and carrier first",
        },
        "--history": {
            "help": "the folder of the monitor's history (default: OUTPUT/history)"
        },
        "--reports": {
            "help": "the folder of the monitor's reports (default: OUTPUT/reports)"
        },
        "job": {"choices": [*STREAMS, *MODEL_STREAMS]},
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    }
    parser = ArgumentParser(prog="iqloom")
    parser.add_argument("--master", help="the Spark master, if it isn't set otherwise")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Inputs, Namespace], None],
        *option_names: str,
        **defaults,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **options[option])
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(run=handler, **defaults)

    receiver_options = (
        "--pulse",
        "--roll-off",
        "--pulse-symbols",
        "--offset",
        "--differential",
    )
    add_command("run-all", _run_all, "--stage", "--folds", *receiver_options, folds=0)
    add_command("validate", _validate)
    add_command("ingest", _ingest, "--strict")
    add_command("merge", _merge)
    add_command("archive", _archive)
    add_command("export-metadata", _export_metadata)
    add_command("bit-features", _bit_features, "--strict", *receiver_options)
    add_command("shaped-features", _shaped_features, "--synchronise")
    add_command("iq-features", _iq_features, *receiver_options)
    add_command("export-features", _export_features)
    add_command("train", _train, "--profile", "--folds", folds=N_FOLDS)
    add_command("score", _score, "--models", "--any-profile", "--format")
    trigger_options = "--every", "--max-files"
    add_command(
        "stream",
        _stream,
        "job",
        "--models",
        "--any-profile",
        "--history",
        "--reports",
        *trigger_options,
        *receiver_options,
    )
    add_command("query", _query, "name", "--format")
    return parser
