"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import os

import pytest
from helpers import data_root

from stationflow.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        Q.hourly_history_all_payloads,
        Q.temp_trends,
        Q.daily_summary,
        Q.paired_forecast_errors,
        Q.latest_forecast_per_hour,
        Q.payload_problem_summary,
        Q.snapshot_key_conflicts,
        Q.missing_ingest_days,
    ],
    ids=lambda q: q.__name__,
)
def test_core_queries_stay_in_the_jvm(spark, query):
    plan = _plan(query(spark, _small()))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_documents_are_parsed_once_per_row(spark):
    plan = _plan(Q.hourly_flatten(spark, _small()))
    assert plan.count("parseJson") == 1, plan


def test_date_filter_and_pruning_reach_the_forecast_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(Q.dashboard_tiles(spark, _small()))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(forecast_ts_utc" in plan and "LessThan(forecast_ts_utc" in plan
    assert "ReadSchema: struct<forecast_ts_utc:timestamp_ntz,lat:double,lon:double>" in plan


def test_key_only_checks_do_not_read_documents(spark):
    for query in (Q.missing_ingest_days, Q.location_identity_conflicts):
        plan = _plan(query(spark, _small()))
        assert "response_json" not in plan


def test_aggregations_combine_before_the_shuffle(spark):
    plan = _plan(Q.daily_summary(spark, _small()))
    assert "partial_avg" in plan and "partial_count" in plan
    plan = _plan(Q.latest_payload_per_location(spark, _small()))
    assert "partial_min" in plan


def test_trend_window_is_partitioned_by_place(spark):
    plan = _plan(Q.temp_trends(spark, _small()))
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines and all("lat" in line and "lon" in line for line in window_lines)
