"""Test small-file writes for a Silver table with many sparse partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from scalehouse.plans.silver import build_from_readings, clean_readings
from scalehouse.runtime import setting
from scalehouse.sources.small_files import write_small_files
from tests.building import list_data_files, make_df
from tests.comparing import assert_results_equal
from tests.test_many_sites import make_weekly_readings


def test_low_volume_site_writes_one_file_and_corruption_is_detected(spark, lake):
    readings_df = make_df(spark, make_weekly_readings(60))
    build_from_readings(lake, readings_df)
    assert sum(path.is_file() for path in Path(lake.silver.path).rglob("*")) == 60
    assert_results_equal(lake.silver.read(), clean_readings(readings_df))

    # Simulate corruption by flipping one bit at the end of the event_id dictionary page.
    file = min(list_data_files(lake.silver))
    content = bytearray(file.read_bytes())
    content[pq.read_metadata(file).row_group(0).column(0).data_page_offset - 1] ^= 1
    file.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="CRC checksum"):
        lake.silver.read().collect()


def test_partition_dir_names_match_spark_and_files_span_arrow_batches(spark, tmp_path):
    key_expr = "get(array('a', 'b=c/d%', '~other', NULL), int(id % 4)) AS key"
    df = (
        spark.range(200, numPartitions=1)
        .selectExpr("id", key_expr)
        .sortWithinPartitions("key")
    )
    df.write.partitionBy("key").parquet(str(tmp_path / "spark"))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        write_small_files(df, str(tmp_path / "arrow"), ["key"], "part")

    actual, expected = (
        [file.parent.name for file in tmp_path.glob(f"{name}/*/*.parquet")]
        for name in ("arrow", "spark")
    )
    assert sorted(actual) == sorted(expected)
    assert_results_equal(spark.read.parquet(str(tmp_path / "arrow")), df)
