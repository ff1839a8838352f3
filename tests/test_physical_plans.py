"""Test the physical plan properties that determine whether a query scales to much larger inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from iqloom.operators.audit import inspect_signals
from iqloom.operators.chunks import WHOLE_CHUNK_PACKING
from iqloom.operators.features import with_iq_features
from iqloom.operators.ordering import with_lag
from iqloom.operators.samples import assign_chunks
from iqloom.plans import captures, demodulation, files, link, samples, votes
from iqloom.sources.capture_files import CaptureFolder
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import materialize
from tests.awkward import SIDECAR_HEADER
from tests.support import npy_bytes

# Upper limits for each lazy query: (shuffles, ArrowEvalPython nodes, Python UDF calls per row).
PLAN_BUDGETS = {
    files.read_iq_files: (0, 1, 2),
    files.read_capture_metadata: (0, 0, 0),
    files.read_truth_symbols: (0, 1, 1),
    captures.iq_components: (1, 0, 0),
    captures.add_noise: (1, 1, 1),
    captures.iq_features: (1, 1, 1),
    captures.bit_features: (1, 1, 1),
    captures.power_energy: (1, 0, 0),
    captures.fft_magnitude: (1, 1, 1),
    captures.mean_spectrum_by_scheme: (2, 1, 1),
    captures.train_serve_skew: (2, 1, 2),
    demodulation.error_rates: (1, 1, 1),
    demodulation.sweep_schemes: (1, 1, 1),
    demodulation.timing_offset_search: (1, 1, 1),
    demodulation.symbols_to_bits: (1, 1, 1),
    demodulation.symbol_confusion: (3, 1, 1),
    demodulation.refine_carrier_phase: (1, 2, 3),
    demodulation.demodulate_unsynchronised: (1, 3, 4),
    samples.signal_moments: (2, 0, 0),
    samples.chunk_spectral_features: (2, 1, 1),
    samples.filter_stream_samples: (1, 0, 0),
    samples.stream_power_quantiles: (2, 0, 0),
    votes.majority_vote: (1, 0, 0),
    votes.vote_accuracy: (3, 0, 0),
    link.sweep_chunks: (3, 1, 1),
    link.verify_selected: (4, 1, 1),
    link.better_scheme_log: (4, 1, 1),
    link.comparison_table: (4, 1, 1),
    link.format_report: (4, 1, 1),
    # Most chunks with votes have no samples. Shuffling the sweep results avoids sending those chunks to the Python UDF.
    link.link_quality_hourly: (6, 1, 1),
}


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(query):
        query(session, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_queries_stay_within_shuffle_and_udf_budgets(plan_of, query):
    plan = plan_of(query)
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    max_shuffles, max_python_nodes, max_udf_calls = PLAN_BUDGETS[query]
    assert node_counts["Exchange"] <= max_shuffles
    assert node_counts["ArrowEvalPython"] <= max_python_nodes
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) <= max_udf_calls
    assert not node_counts.keys() & {
        "BatchEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    }


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert (
        "ReadSchema: struct<capture_id:string,i:array<float>,q:array<float>>"
        in plan_of(captures.iq_features)
    )
    assert re.search(
        r"PushedFilters: .*In\(modulation_type", plan_of(demodulation.error_rates)
    )
    moments_plan = plan_of(samples.signal_moments)
    assert (
        "ReadSchema: struct<stream_id:bigint,sample_idx:bigint,i:float,q:float>"
        in moments_plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(i,Infinity\)", moments_plan)


def test_sample_example_pushes_down_filters_and_limits_rows_before_shuffle(plan_of):
    plan = plan_of(link.sample_example)
    assert re.search(
        r"PushedFilters: .*EqualTo\(stream_id.*LessThanOrEqual\(sample_idx", plan
    )
    nodes = re.findall(r"^\(\d+\) (Scan|WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert nodes == ["Scan", "WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_partial_chunks_are_merged_once_without_exploding_into_samples(plan_of):
    def merge_query(session, folder):
        packed_df = materialize(
            WHOLE_CHUNK_PACKING.pack(
                assign_chunks(Inputs(session, folder).read("stream_samples"))
            )
        )
        return with_iq_features(WHOLE_CHUNK_PACKING.merge(packed_df))

    plan = plan_of(merge_query)
    assert plan.count("merge_blocks(") == 1 and "sample_idx" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_truth_file_referenced_by_most_sidecars_uses_skew_join(
    spark, catalogue, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000
    )

    def make_listing(path, content):
        return session.range(20_000).selectExpr(
            f"format_string('{path}', id) file_path", "now() modified_at", content
        )

    folder = CaptureFolder(
        make_listing("signals/%d.dat", "X'0000803F00000040' file_bytes"),
        make_listing(
            "metadata/%d.csv",
            f"'{SIDECAR_HEADER}\\nBPSK,1,1,1,x,' || if(id % 3 = 0, id, 0) || '.npy' file_text",
        ),
        make_listing("%d.npy", f"X'{npy_bytes([1]).hex()}' file_bytes"),
    )
    status_counts_df = inspect_signals(folder, catalogue).groupBy("status").count()
    assert status_counts_df.collect() == [("ok", 20_000)]
    status_counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_with_lag_finds_previous_row_across_range_boundaries_at_every_level(spark):
    boundaries = [sign * 2**bits for sign in (-1, 1) for bits in (3, 21, 22, 42, 50)]
    positions = sorted(
        boundary + offset for boundary in boundaries for offset in (-1, 0, 5)
    )
    df = spark.createDataFrame(
        [(key, position) for key in "ab" for position in positions],
        "key string, at bigint",
    )
    lagged_df = with_lag(df, ["key"], "at", ["at"]).select(
        "key", "at", col("previous.at")
    )
    assert sorted(lagged_df.collect()) == [
        (key, *pair) for key in "ab" for pair in zip(positions, [None, *positions])
    ]
