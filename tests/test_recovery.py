"""Jobs stopped inside a write or run again lose and double nothing."""

from __future__ import annotations

import pytest
from helpers import ALPHA, G1_DOCUMENT, empty_forecasts, forecast_frame, raw_frame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import payloads, quality
from stationflow.plans import jobs
from stationflow.sources import tables
from stationflow.sources.tables import new_database, read

RUN_TS = "2026-04-01 06:00:00"


def _row(name, day, value):
    return (name, f"{day} 05:00:00", 1.0, 1.0, f'{{"v": {value}}}')


def _values(spark, wh):
    return sorted((str(r.location_name), r.response_json) for r in jobs.read_archive(spark, wh).collect())


def test_two_batches_of_one_run_are_both_kept(spark):
    wh = jobs.Warehouse(new_database(spark, "two_batches"))
    jobs.load_archive(spark, wh, raw_frame(spark, [_row("a", "2026-03-01", 1), _row("a", "2026-03-02", 2)]))
    first = raw_frame(spark, [_row("b", "2026-03-02", 3), (None, None, 1.0, 1.0, '{"v": 4}')])
    second = raw_frame(spark, [_row("c", "2026-03-02", 5), _row("c", "2026-03-01", 6)])
    assert jobs.ingest_batch(spark, wh, first, RUN_TS) == 4
    assert jobs.ingest_batch(spark, wh, second, RUN_TS) == 6
    once = _values(spark, wh)
    for again in (first, second):
        assert jobs.ingest_batch(spark, wh, again, RUN_TS) == 6
    assert _values(spark, wh) == once
    assert not [t.name for t in spark.catalog.listTables(wh.database) if "base" in t.name or "pending" in t.name]


def test_a_swap_stopped_between_partitions_is_finished_by_the_next_read(spark, monkeypatch):
    wh = jobs.Warehouse(new_database(spark, "half_swap"))
    jobs.load_archive(spark, wh, raw_frame(spark, [_row("a", "2026-03-01", 1), _row("a", "2026-03-02", 2)]))
    whole = tables._finish_pending

    def stopped(session, table):
        # As a crash would: one partition is gone, its new rows have not arrived.
        if tables.table_exists(session, table + "__pending"):
            session.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (ingest_date = DATE'2026-03-02')")
            raise KeyboardInterrupt
        whole(session, table)

    monkeypatch.setattr(tables, "_finish_pending", stopped)
    batch = raw_frame(spark, [_row("b", "2026-03-01", 3), _row("b", "2026-03-02", 4)])
    with pytest.raises(KeyboardInterrupt):
        jobs.ingest_batch(spark, wh, batch, RUN_TS)
    monkeypatch.undo()
    assert [v for _, v in _values(spark, wh)] == ['{"v": 1}', '{"v": 2}', '{"v": 3}', '{"v": 4}']
    assert jobs.ingest_batch(spark, wh, batch, RUN_TS) == 4


def test_a_failing_load_keeps_the_archive(spark):
    wh = jobs.Warehouse(new_database(spark, "failing_load"))
    jobs.load_archive(spark, wh, raw_frame(spark, [_row("a", "2026-03-01", 1)]))
    bad = raw_frame(spark, [_row("b", "2026-03-01", 2)]).withColumn("response_json", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        jobs.load_archive(spark, wh, bad)
    assert jobs.read_archive(spark, wh).count() == 1


def test_other_sessions_read_the_staging_view_before_and_after_a_refresh(spark):
    wh = jobs.Warehouse(new_database(spark, "view"))
    jobs.load_archive(spark, wh, raw_frame(spark, [(ALPHA[0], "2026-04-02 05:00:00", *ALPHA[1:], G1_DOCUMENT)]))
    jobs.transform(spark, wh, RUN_TS)
    jobs.build_final(spark, wh, empty_forecasts(spark), RUN_TS)
    jobs.build_marts(spark, wh)
    dashboard = spark.newSession()
    view = jobs.staging_view_name(wh)
    assert dashboard.table(view).count() == 4
    forecasts = forecast_frame(spark, [("2026-04-02 00:00:00", "2026-04-01 00:00:00", *ALPHA[1:], 5.0)])
    jobs.build_final(spark, wh, forecasts, RUN_TS)
    assert dashboard.table(view).count() == 5


def test_the_run_log_keeps_the_error_of_a_failed_step(spark):
    wh = jobs.Warehouse(new_database(spark, "errors"))
    jobs.load_archive(spark, wh, raw_frame(spark, [_row("a", "2026-03-01", 1)]))
    jobs.daily_run(spark, wh, spark.createDataFrame([], schemas.RAW), empty_forecasts(spark), RUN_TS)
    log = {r.step: r for r in read(spark, wh.run_log).collect()}
    assert log["ingest"].status == "failed" and "EmptyRefreshError" in log["ingest"].error
    assert log["transform"].status == "skipped" and log["transform"].error is None


def test_documents_with_a_repeated_key_are_json_and_times_end_where_they_end(spark):
    hours = '"temperature_2m": [1], "relative_humidity_2m": [1], "wind_speed_10m": [1], "precipitation": [1]'
    repeated = f'{{"hourly": {{"time": ["2026-04-01T00:00"], {hours}}}, "x": 1, "x": 2}}'
    newline = f'{{"hourly": {{"time": ["2026-04-01T00:00\\n"], {hours}}}}}'
    rows = raw_frame(spark, [("a", "2026-04-01 00:00:00", 1.0, 1.0, repeated), ("b", "2026-04-01 00:00:00", 1.0, 1.0, newline)])
    assert [(r.location_name, r.reason) for r in payloads.payload_problems(rows).collect()] == [("b", "bad_time")]


def test_the_newest_document_of_an_empty_archive_is_an_error_for_any_column(spark):
    with pytest.raises(Exception, match="no archived document"):
        payloads.latest_payload(spark.createDataFrame([], schemas.RAW)).count()
    assert payloads.latest_payload(raw_frame(spark, [_row("a", "2026-03-01", 1)])).count() == 1


def test_an_empty_table_is_named(spark):
    with pytest.raises(ValueError, match="hourly"):
        quality.raise_on_empty([{"table_name": "hourly", "check_name": "row_count", "passed": False}])
