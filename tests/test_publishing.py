"""Tests for publishing the lakehouse layers to the catalog and replaying dead letters into them."""

import pytest
from pyspark.sql.functions import lit

from scalehouse import Lakehouse
from scalehouse.plans.bronze import get_accepted_readings, land
from scalehouse.plans.dead_letters import replay_dead_letters
from scalehouse.plans.publishing import load_and_publish, publish_layers
from scalehouse.plans.silver import upsert_silver
from tests.building import make_df, reading, fail_before_write, list_lake_files, utc
from tests.comparing import rows


def test_new_session_reads_current_rows_from_catalog(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake[prod]"), period="day")
    load_and_publish(
        lake,
        make_df(spark, [reading("a", "2024-01-05 08:00", site_id="SITE_B")]),
        1,
        utc("2024-01-06"),
    )
    load_and_publish(
        lake,
        make_df(spark, [reading("a"), reading("b", kg=20_000), reading(None)]),
        2,
        utc("2024-01-07"),
    )
    files_before = list_lake_files(lake)
    publish_layers(lake)
    assert list_lake_files(lake) == files_before

    session = spark.newSession()
    star = session.sql(
        "SELECT event_id, site_id FROM gold.fact_weighments JOIN gold.dim_site USING (site_sk)"
    )
    assert (
        rows(star)
        == rows(session.table("silver.stg_weigh_readings"), "event_id", "site_id")
        == [("a", "SITE_A")]
    )
    table_names = (
        "bronze.weigh_readings_raw",
        "bronze.weigh_readings_reject",
        "silver.weigh_readings_clean",
    )
    assert [session.table(name).count() for name in table_names] == [3, 1, 2]


def test_dead_letter_replay_records_each_outcome_once_after_failure(
    spark, lake, monkeypatch
):
    readings = [
        reading("new", device_status=" fault "),
        reading("new", delay_s=5, shift=None),
        reading("earlier", "22:00:00", shift="GRAVEYARD"),
        reading("earlier", "22:00:00", delay_s=9),
        reading("later"),
        reading("later", delay_s=9, shift="evening"),
        reading("timeless", event_ts="junk", shift="x\t"),
    ]
    batch = make_df(spark, readings * 2)
    land(lake, batch)
    upsert_silver(lake, get_accepted_readings(batch))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_write(patch, lake.silver)
        replay_dead_letters(lake)

    assert rows(
        replay_dead_letters(lake),
        "event_id",
        "device_status",
        "shift",
        "remaining_reason",
        "outcome",
    ) == [
        ("earlier", "OK", "NIGHT", None, "REPLACED"),
        ("later", "OK", "EVENING", None, "DUPLICATE"),
        ("new", "FAULT", "DAY", None, "INSERTED"),
        ("new", "OK", "DAY", None, "DUPLICATE"),
        ("timeless", "OK", "X\t", "UNKNOWN_SHIFT", "STILL_REJECTED"),
    ]
    assert rows(lake.silver.read(), "event_id", "shift") == [
        ("earlier", "NIGHT"),
        ("later", "DAY"),
        ("new", "DAY"),
    ]
    assert (lake.bronze.read().count(), lake.dead_letters.read().count()) == (8, 10)

    files_before = list_lake_files(lake)
    replay_dead_letters(lake, {"shift": lit("DAY")})
    assert list_lake_files(lake) == files_before
