"""Scratch directories are always on storage accessible to every executor."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from scalehouse.runtime import run_concurrently, new_scratch_dir
from scalehouse.sources.files import Storage


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_each_run_gets_unique_scratch_dir_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_dir = new_scratch_dir(session)
    second_dir = new_scratch_dir(session)
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs:///shared/scalehouse-"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_fake_cluster_session({}))


def test_temporary_folder_cleanup_preserves_siblings(spark):
    with Storage.temporary_folder(spark) as sibling:
        with Storage.temporary_folder(spark) as folder:
            spark.range(1).write.parquet(f"{folder}/rows")
        assert (
            Path(sibling.removeprefix("file:")).exists()
            and not Path(folder.removeprefix("file:")).exists()
        )


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "weighing")
    assert run_concurrently(
        spark, lambda: 1, lambda: context.getLocalProperty("team")
    ) == [1, "weighing"]
