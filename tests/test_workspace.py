"""On a cluster, intermediate files are written to shared storage, never to a node's local disk."""

from unittest.mock import Mock

import pytest

from iqloom.sources.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    new_run_folder,
    get_shared_folder,
)


def session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return Mock(sparkContext=context, conf=conf)


def test_runs_get_unique_folders_under_shared_folder():
    spark = session("yarn", {SHARED_FOLDER_CONFIG_KEY: "hdfs:///shared/"})
    folders = {new_run_folder(spark, "job") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/iqloom/job-") for folder in folders
    )


def test_cluster_session_requires_shared_folder_config():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(session("yarn", {}))


def test_local_session_falls_back_to_single_temporary_folder():
    spark = session("local[2]", {})
    assert (
        get_shared_folder(spark)
        == get_shared_folder(spark)
        == spark.sparkContext.getCheckpointDir()
    )
