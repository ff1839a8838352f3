"""End-to-end tests for the five pipeline stages and the CLI."""

from unittest.mock import patch

import numpy as np
import pytest

from iqloom import cli
from iqloom.functions.filters import root_raised_cosine
from iqloom.jobs import stages
from iqloom.jobs.stages import STAGES, PipelineStages
from iqloom.jobs.training import Training
from iqloom.plans import files_sql, link_sql, votes_sql
from iqloom.sources.feature_csv import parse_feature_lines, read_lines
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from tests.awkward import CONSTELLATION_SIZES, SIDECAR_HEADER
from tests.learnable import SMALL_LEARNERS
from tests.support import assert_same_rows, noise, npy_bytes, run_sql, shape_pulses


def test_pipeline_resumes_after_failure_and_rerun_invalidates_downstream_stages(
    spark, learnable_folder, tmp_path
):
    job = PipelineStages(
        Inputs(spark, learnable_folder),
        str(tmp_path),
        Training(SMALL_LEARNERS, n_folds=0),
    )

    def get_finished_stages():
        return [stage for stage in STAGES if job.is_finished(stage)]

    failure = OSError("a failure made up for the test")
    with patch.object(stages, "train_and_evaluate", side_effect=failure), pytest.raises(
        OSError, match="made up"
    ):
        job.run_all()
    assert (
        get_finished_stages() == ["ingest", "features"]
        and not (tmp_path / "comparisons").exists()
    )

    with patch.object(
        stages,
        "build_iq_features",
        side_effect=AssertionError("a finished stage ran again"),
    ):
        summary = sorted(job.run_all().collect())
    n_captures = run_sql(learnable_folder, files_sql.MERGE_NEW_CAPTURES).num_rows
    n_sweep_rows = run_sql(learnable_folder, link_sql.SWEEP_CHUNKS).num_rows
    expected_counts = [
        n_captures,
        n_captures - 1,
        n_captures - 1,
        n_sweep_rows,
        n_sweep_rows // 3,
    ]
    assert [row[:3] for row in summary] == list(
        zip(range(1, 6), STAGES, expected_counts)
    )
    ingest, features, train, verify, monitor = (row.accuracy for row in summary)
    assert ingest is features is None and train >= 0.85 and verify == monitor >= 0.85

    files_before = set(tmp_path.rglob("*"))
    assert sorted(job.run_all().collect()) == summary
    assert set(tmp_path.rglob("*")) == files_before

    cli.main(["run-all", "--stage", "features", learnable_folder, str(tmp_path)], spark)
    assert get_finished_stages() == ["ingest", "features"]
    cli.main(
        [
            "score",
            "--format",
            "csv",
            "--models",
            f"{tmp_path}/models",
            str(tmp_path),
            f"{tmp_path}/scored",
        ],
        spark,
    )
    assert (
        Table(spark, tmp_path / "scored/predictions").read().count() == n_captures - 1
    )


@pytest.mark.parametrize(
    "command, table, sql",
    [
        pytest.param(
            ["query", "majority_vote", "--format", "csv"],
            "",
            votes_sql.MAJORITY_VOTE,
            id="query",
        ),
        pytest.param(
            ["validate"], "audit", files_sql.VALIDATE_CAPTURE_FOLDER, id="validate"
        ),
        pytest.param(
            ["stream", "decisions"],
            "decisions",
            votes_sql.UPSERT_CHUNK_DECISIONS,
            id="stream",
        ),
    ],
)
def test_commands_publish_their_tables(
    spark, awkward_folder, tmp_path, command, table, sql
):
    cli.main([*command, awkward_folder, str(tmp_path)], spark)
    assert_same_rows(
        Table(spark, tmp_path / table).read().toArrow(), run_sql(awkward_folder, sql)
    )


def test_receiver_options_demodulate_pulse_shaped_differential_captures(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    for name in ("signals", "metadata"):
        (tmp_path / name).mkdir()
    for scheme, constellation_size in CONSTELLATION_SIZES.items():
        truth = rng.integers(constellation_size, size=500)
        tx_samples = shape_pulses(
            scheme, truth, root_raised_cosine(0.25, 11), offset=6, differential=True
        )
        (tx_samples + noise(rng, len(tx_samples), 25)).astype("<c8").tofile(
            tmp_path / f"signals/{scheme}.dat"
        )
        (tmp_path / f"metadata/{scheme}.npy").write_bytes(npy_bytes(truth))
        (tmp_path / f"metadata/{scheme}.csv").write_text(
            f"{SIDECAR_HEADER}\n{scheme},25,500,0,,metadata/{scheme}.npy"
        )

    def compute_error_rates(*options):
        cli.main(["bit-features", *options, str(tmp_path), f"{tmp_path}/out"], spark)
        return [
            row.ber for row in Table(spark, tmp_path / "out/features").read().collect()
        ]

    assert min(compute_error_rates()) > 0.3
    assert compute_error_rates(
        "--pulse", "rrc", "--roll-off", "0.25", "--offset", "6", "--differential"
    ) == [0, 0, 0]
    cli.main(["export-features", f"{tmp_path}/out/features", f"{tmp_path}/csv"], spark)
    assert [
        row.valid
        for row in parse_feature_lines(read_lines(spark, f"{tmp_path}/csv")).collect()
    ] == [True] * 3


def test_training_from_csv_requires_profile_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--profile"):
        cli.main(["train", f"{tmp_path}/features.csv", str(tmp_path)], spark)
