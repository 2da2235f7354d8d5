"""Tests for ingesting readings that are already in storage into Bronze."""

from scalehouse.plans import bronze
from scalehouse.quality.queries import quality_audit_report
from tests.building import reading, write_data_folder
from tests.comparing import rows


def test_audit_ingests_stored_readings_without_caching(spark, tmp_path, monkeypatch):
    original_cached, cached_dfs = bronze.cached, []
    monkeypatch.setattr(
        bronze, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    report = quality_audit_report(
        spark, write_data_folder(tmp_path, weigh_readings=[reading(), reading(None)])
    )
    assert rows(report.filter("check_name = 'reject_rate'"), "check_value") == [(0.5,)]
    assert cached_dfs == []
