"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from scalehouse.operators.checks import run_checks, unique
from scalehouse.operators.joins import broadcast_if_small
from scalehouse.plans import rollups
from scalehouse.plans.bronze import get_accepted_readings
from scalehouse.plans.derived import read_report_star, read_staging
from scalehouse.plans.queries import decode_readings, merge_corrected_readings
from scalehouse.runtime import setting
from tests.building import reading, utc, write_data_folder
from tests.comparing import rows

NOON = utc("12:00:00")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_deduplicates_events_before_its_only_shuffle(spark, small_dir, plan_of):
    operators = get_operator_names(plan_of(read_staging(spark, small_dir)))
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")


def test_rollup_prunes_columns_and_parses_timestamps_once(spark, small_dir, plan_of):
    plan = plan_of(rollups.throughput(read_staging(spark, small_dir), NOON))
    assert not re.search("material_code|operator_id|unit_of_measure", plan)
    assert plan.count("RLIKE") == 1 and get_operator_names(plan).count("Exchange") == 2


def test_filters_do_not_duplicate_json_parsing(spark, small_dir, plan_of):
    assert (
        plan_of(get_accepted_readings(decode_readings(spark, small_dir))).count(
            "from_json"
        )
        == 1
    )


def test_fact_build_adds_no_shuffle(spark, small_dir, plan_of):
    operators = get_operator_names(plan_of(read_report_star(spark, small_dir).fact))
    assert (operators.count("Exchange"), operators.count("BroadcastHashJoin")) == (1, 2)


def test_uniqueness_check_filters_to_new_ids_before_shuffle(spark, plan_of):
    new_ids = {"id": broadcast_if_small(spark.range(5))}
    operators = get_operator_names(
        plan_of(
            run_checks({"things": spark.range(1000)}, [unique("things", "id")], new_ids)
        )
    )
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_small_correction_batch_joins_outcomes_without_shuffle(
    spark, tmp_path, plan_of
):
    tables = {
        "weigh_readings": [reading("a"), reading("b")],
        "resent_readings": [reading("b", kg=5), reading("c")],
    }
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merged = merge_corrected_readings(spark, write_data_folder(tmp_path, **tables))
        assert "Exchange" not in get_operator_names(plan_of(merged))
    assert rows(merged, "event_id", "outcome") == [
        ("a", "KEPT"),
        ("b", "UPDATED"),
        ("c", "INSERTED"),
    ]
