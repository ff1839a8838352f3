"""Streaming I/O and state size scale with input volume, regardless of stream history or key distribution."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, spark_partition_id

from iqloom.constants import CHUNK_KEY
from iqloom.operators.joins import salted_join
from iqloom.sources.inputs import Inputs
from iqloom.streaming.job import Pace, StreamJob
from iqloom.streaming.sweeps import Sweeps
from tests.feeds import LOG, SAMPLES, make_synthetic_feed


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    command = [
        sys.executable,
        "-m",
        "tests.batch_costs",
        tmp_path_factory.mktemp("costs"),
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr
    return json.loads(result.stdout.splitlines()[-1])


def test_sweep_lookup_uses_dynamic_partition_pruning(spark, tmp_path, capsys):
    inputs = Inputs(spark, tmp_path)
    samples_df = make_synthetic_feed(spark, SAMPLES, 0, 1).withColumn(
        "stream_id", explode(expr("sequence(1L, 400)"))
    )
    samples_df.write.parquet(inputs.path(SAMPLES))
    Path(inputs.path(LOG)).mkdir()
    sweeps = Sweeps.publish(inputs, f"{tmp_path}/sweeps", bucket_chunks=40)
    target_partition = f"bucket={sweeps.rows.filter('stream_id = 7').first().bucket}"
    other_files = [
        path
        for path in tmp_path.glob("sweeps/*/*.parquet")
        if path.parent.name != target_partition
    ]
    for path in other_files:
        # Corrupt the other partitions so the scan fails if they are not pruned.
        path.write_bytes(bytes(path.stat().st_size))
    vote_keys_df = spark.range(1).selectExpr("id + 7 AS stream_id", "id AS chunk_no")
    result_df = sweeps.around(vote_keys_df).select(*CHUNK_KEY)
    result_df.explain("formatted")
    assert "dynamicpruningexpression(bucket" in capsys.readouterr().out
    assert len(other_files) == 9 and (7, 0) in result_df.collect()


def test_salted_join_spreads_skewed_key_across_all_tasks(spark, tmp_path):
    partition_sizes = []
    schemas = {"sidecars": "id long, path string", "truths": "path string, truth long"}

    def append_and_join(feed, df):
        def process_batch(batch):
            joined_df = batch.keep(batch.rows.withColumn("task", spark_partition_id()))
            partition_sizes.extend(
                count for _, count in joined_df.groupBy("task").count().collect()
            )
            batch.table("joined").append(joined_df.select("id", "truth"))

        df.write.parquet(f"{tmp_path}/{feed}", "append")
        streams = (
            spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
            for name, schema in schemas.items()
        )
        return StreamJob(
            "join",
            salted_join(*streams, "path", "id"),
            f"{tmp_path}/out",
            Pace(),
            process_batch,
            "append",
        ).wait()

    (tmp_path / "truths").mkdir()
    sidecars_df = spark.range(20_000).selectExpr(
        "id", "string(if(id % 10 = 0, id, 0)) AS path"
    )
    append_and_join("sidecars", sidecars_df.filter("id < 10000"))
    append_and_join(
        "truths",
        spark.range(0, 20_000, 10).selectExpr("string(id) AS path", "-id AS truth"),
    )
    joined_df = (
        append_and_join("sidecars", sidecars_df.filter("id >= 10000"))
        .table("joined")
        .read()
    )
    assert sorted(joined_df.collect()) == [
        (n, 0 if n % 10 else -n) for n in range(20_000)
    ]
    assert len(partition_sizes) == 16 and max(partition_sizes) < 1.5 * 10_000 / 8
