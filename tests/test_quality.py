"""Data tests and audits pass on valid data and fail on injected errors."""

import pytest
from pyspark.sql.functions import col, lit, when

from scalehouse.operators import checks
from scalehouse.plans.gold import derive_models
from scalehouse.plans.silver import upsert_silver
from scalehouse.plans.star import load_fact
from scalehouse.quality import audits, queries
from scalehouse.quality.inspections import weight_rules
from scalehouse.quality.suite import run_data_tests
from tests.building import make_df, reading, make_staged_df, utc, write_data_folder
from tests.comparing import rows

NOON = utc("12:00:00")


@pytest.fixture
def things(spark):
    records = [
        ("a", 1),
        ("a", 2),
        ("a", 30),
        ("b", 30),
        ("b", None),
        ("", 5),
        (None, -1),
        (None, 5),
    ]
    return make_df(spark, records, {"code": "string", "size": "int"})


def test_failure_counts_for_each_check_type(things):
    check_specs = [
        checks.unique("things", "code"),
        checks.not_null("things", "code"),
        checks.accepted_values("things", "code", ["b"]),
        checks.accepted_range("things", "size", 1, 5),
        checks.expression("things", "size", col("size") != 4),
    ]
    assert rows(
        checks.run_checks({"things": things}, check_specs), "test", "failures", "passed"
    ) == [
        ("accepted_range", 3, False),
        ("accepted_values", 2, False),
        ("expression", 0, True),
        ("not_null", 2, False),
        ("unique", 2, False),
    ]


def test_find_helpers_return_violations(spark, things):
    assert rows(checks.find_duplicate_values(things, "code")) == [("a", 3), ("b", 2)]
    assert rows(checks.find_null_rows(things, "size")) == [("b", None)]
    assert rows(checks.find_unaccepted_values(things, {"code": ["a"]})) == [
        ("code", "", 1),
        ("code", "b", 2),
    ]
    assert rows(checks.find_rule_violations(things, {"positive": col("size") > 0})) == [
        (None, -1, "positive")
    ]
    parent_df = make_df(spark, [("a",), ("a",), ("b",), (None,)], {"code": "string"})
    assert rows(checks.find_orphans(things, parent_df, ["code"])) == [("", 5)]


def test_every_declared_test_can_pass_and_fail(spark):
    valid_models = derive_models(make_staged_df(spark, [reading()]), NOON)
    checks.require_passed(run_data_tests(valid_models))

    def inject_errors(model):
        null_df = model.select(
            *(lit(None).cast(dtype).alias(name) for name, dtype in model.dtypes)
        )
        invalid = {
            "site_id": "X",
            "device_status": "X",
            "shift": "X",
            "gross_weight_kg": 0,
        }
        invalid_df = model.withColumns(
            {
                name: lit(value)
                for name, value in invalid.items()
                if name in model.columns
            }
        )
        return model.union(model).union(null_df).union(invalid_df)

    results = run_data_tests(
        {name: inject_errors(model) for name, model in valid_models.items()}
    )
    assert rows(results, "failures", "passed") == [(1, False)] * 30


def test_audits_fail_only_above_their_thresholds(spark):
    def make_silver_df(ingest_time):
        return make_df(spark, [(utc(ingest_time),)], {"ingest_ts": "timestamp"})

    def make_df_with_nulls(null_count):
        return spark.range(100).select(
            when(col("id") >= null_count, "id").alias("event_id")
        )

    cases = [
        (audits.audit_reject_rate(spark.range(9), spark.range(1)), 0.1, True),
        (audits.audit_reject_rate(spark.range(8), spark.range(2)), 0.2, False),
        (audits.audit_null_rate(make_df_with_nulls(1)), 0.01, True),
        (audits.audit_null_rate(make_df_with_nulls(2)), 0.02, False),
        (audits.audit_freshness(make_silver_df("12:00:00"), NOON), 0, True),
        (audits.audit_freshness(make_silver_df("12:00:01.5"), NOON), -1, True),
        (audits.audit_freshness(make_silver_df("11:49:59.001"), NOON), 600, True),
        (audits.audit_freshness(make_silver_df("11:49:59"), NOON), 601, False),
        (audits.audit_gold_gap(spark.range(100), spark.range(95)), 0.05, True),
        (audits.audit_gold_gap(spark.range(100), spark.range(94)), 0.06, False),
    ]
    for audit, value, passed in cases:
        assert rows(audit, "check_value", "passed") == [(value, passed)]


def test_strict_mode_raises_on_failed_checks(spark, awkward_dir, empty_dir):
    with pytest.raises(
        checks.QualityError, match="column_name=site_id, test=accepted_values"
    ):
        queries.data_test_suite(spark, awkward_dir, strict=True)
    with pytest.raises(
        checks.QualityError, match="check_name=freshness, check_value=9999"
    ):
        queries.quality_audit_report(spark, empty_dir, strict=True)


def test_checks_accept_custom_parameters(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, weigh_readings=[reading("a", kg=50), reading("b", operator_id=None)]
    )
    assert rows(queries.check_not_null(spark, folder, ["operator_id"], limit=0.5)) == [
        ("operator_id", 2, 1, 0.5, True)
    ]
    assert rows(queries.check_accepted_values(spark, folder, {"event_id": ["a"]})) == [
        ("event_id", "b", 1)
    ]
    assert rows(
        queries.check_weight_rules(spark, folder, weight_rules(high=500)), "event_id"
    ) == [("b",)]


def test_audit_detects_fact_table_lagging_silver(spark, lake):
    readings = [reading("loaded"), reading("waiting", delay_s=5)]
    upsert_silver(lake, make_df(spark, readings))
    for loaded_count, expected in ((1, (0.5, False)), (2, (0.0, True))):
        load_fact(lake, make_staged_df(spark, readings[:loaded_count]), NOON)
        gap_df = audits.audit_lakehouse(lake, NOON).filter("check_name = 'gold_gap'")
        assert rows(gap_df, "check_value", "passed") == [expected]
