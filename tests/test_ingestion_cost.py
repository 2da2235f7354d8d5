"""Tests for ingestion overhead per micro-batch and per Silver file."""

import os

from pyspark.sql.functions import spark_partition_id

from scalehouse.plans.silver import build_from_readings, clean_readings
from scalehouse.runtime import setting
from scalehouse.sources.files import Storage
from scalehouse.sources.layouts import SilverTable
from scalehouse.streaming.runner import start_stream
from tests.building import make_df, reading
from tests.comparing import assert_results_equal
from tests.test_many_sites import make_weekly_readings
from tests.test_streaming import replay_batches


def test_cache_compression_is_disabled_only_for_streams(spark, lake):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    conf_values = []

    def record_conf(batch, _):
        conf_values.append(batch.sparkSession.conf.get(conf_key))

    replay_batches(
        lake,
        lambda lake, source: start_stream(source, lake.checkpoint("any"), record_conf),
        [reading()],
    )
    assert (conf_values, spark.conf.get(conf_key)) == (["false"], "true")


def test_high_volume_sites_are_read_by_separate_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr(SilverTable, "LARGE_FILE_BYTES", 10_000, raising=False)
    high_volume = [
        reading(f"{site}{i}", site_id=f"BUSY_{site}")
        for site in "AB"
        for i in range(2000)
    ]
    readings = make_df(spark, make_weekly_readings(60) + high_volume)
    build_from_readings(lake, readings)
    with setting(spark, "spark.sql.files.minPartitionNum", "2"):
        site_partitions = (
            lake.silver.read()
            .select("site_id", spark_partition_id())
            .distinct()
            .collect()
        )
    assert (
        len(
            {
                partition_id
                for site, partition_id in site_partitions
                if site.startswith("BUSY")
            }
        )
        == 2
    )
    assert_results_equal(lake.silver.read(), clean_readings(readings))
    assert lake.silver.read(partitions=["event_period=2030-01-01"]).count() == 0


def test_move_contents_includes_checksums_without_per_file_existence_checks(
    spark, tmp_path, monkeypatch
):
    def create_files(folder, names):
        for name in names:
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_text(name)

    existing_files = {f"site={site}/old" for site in range(20)}
    new_files = {
        f"site={site}/{name}" for site in range(21) for name in ("new", ".new.crc")
    }
    create_files("table", existing_files)
    create_files("load", new_files | {"_SUCCESS"})
    storage = Storage(spark, str(tmp_path))
    original_exists = os.path.exists
    exists_calls = []
    with monkeypatch.context() as patch:
        patch.setattr(
            os.path,
            "exists",
            lambda path: exists_calls.append(path) or original_exists(path),
        )
        storage.move_contents(str(tmp_path / "load"), str(tmp_path / "table"))

    contents = {
        str(path.relative_to(tmp_path / "table")): path.read_text()
        for path in tmp_path.glob("table/*/*")
    }
    assert contents == {name: name for name in existing_files | new_files}
    assert not (tmp_path / "table/_SUCCESS").exists()
    assert len(exists_calls) < 20
