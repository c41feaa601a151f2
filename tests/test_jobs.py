"""Writing jobs: the guarded refresh, failures that keep old rows, and restarting the daily run."""

from __future__ import annotations

import os

import pytest
from compare import same_bags
from helpers import data_root
from helpers import G1_DOCUMENT, raw_frame, ts
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.plans import jobs
from stationflow.sources.tables import EmptyRefreshError, create_tables, new_database, read, read_input, refresh

RUN_TS = "2026-04-01 06:00:00"


def test_refresh_is_all_or_nothing(spark):
    db = new_database(spark, "refresh_test")
    table = f"{db}.numbers"
    refresh(spark.range(10).withColumnRenamed("id", "n"), table)
    refresh(spark.range(3).withColumnRenamed("id", "n"), table)
    with pytest.raises(EmptyRefreshError):
        refresh(spark.range(0).withColumnRenamed("id", "n"), table)
    assert read(spark, table).count() == 3
    failing = spark.range(100).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception, match="made-up failure"):
        refresh(failing, table)
    assert sorted(r["n"] for r in read(spark, table).collect()) == [0, 1, 2]
    assert [t.name for t in spark.catalog.listTables(db)] == ["numbers"]


def test_refresh_binds_columns_by_name(spark):
    db = new_database(spark, "refresh_names")
    swapped = spark.createDataFrame([(2.0, 1.0)], "lon double, lat double")
    with pytest.raises(ValueError, match="missing columns"):
        refresh(swapped, f"{db}.t", ddl="lat double, lon double, temp_c double")
    refresh(swapped.withColumn("temp_c", F.lit(3.0)), f"{db}.t", ddl="lat double, lon double, temp_c double")
    row = read(spark, f"{db}.t").collect()[0]
    assert (row["lat"], row["lon"], row["temp_c"]) == (1.0, 2.0, 3.0)


def test_create_tables_keeps_existing_rows(spark):
    db = new_database(spark, "setup")
    names = create_tables(spark, db)
    assert set(names) >= {"raw", "raw_stage", "hourly", "daily", "forecast", "final", "final_history"}
    refresh(raw_frame(spark, [("a", "2026-04-01 00:00:00", 1.0, 1.0, "{}")]), f"{db}.raw", ddl=schemas.RAW)
    create_tables(spark, db)
    assert read(spark, f"{db}.raw").count() == 1


def test_transform_fails_and_keeps_tables_without_usable_rows(spark):
    wh = jobs.Warehouse(new_database(spark, "transform"))
    jobs.load_archive(spark, wh, raw_frame(spark, [("a", "2026-04-01 00:00:00", 1.0, 1.0, G1_DOCUMENT)]))
    assert jobs.transform(spark, wh, RUN_TS) == 4
    jobs.load_archive(spark, wh, raw_frame(spark, [("a", "2026-04-02 00:00:00", 1.0, 1.0, "{}")]))
    with pytest.raises(EmptyRefreshError):
        jobs.transform(spark, wh, RUN_TS)
    assert read(spark, wh.hourly).count() == 4
    assert [r["reason"] for r in read(spark, wh.transform_quarantine).collect()] == ["no_hourly"]
    jobs.load_archive(spark, wh, raw_frame(spark, [(None, None, 1.0, 1.0, "{}")]))
    with pytest.raises(EmptyRefreshError, match="no usable row"):
        jobs.transform(spark, wh, RUN_TS)


def test_ingest_rejects_an_empty_batch(spark):
    wh = jobs.Warehouse(new_database(spark, "ingest"))
    jobs.load_archive(spark, wh, raw_frame(spark, [("a", "2026-04-01 00:00:00", 1.0, 1.0, "{}")]))
    with pytest.raises(EmptyRefreshError):
        jobs.ingest_batch(spark, wh, spark.createDataFrame([], schemas.RAW), RUN_TS)
    assert read(spark, wh.raw).count() == 1


def test_ingest_rewrites_only_the_dates_it_touches(spark):
    wh = jobs.Warehouse(new_database(spark, "ingest_dates"))
    archive = raw_frame(
        spark,
        [
            ("a", "2026-03-01 05:00:00", 1.0, 1.0, '{"v": 1}', "keep-me"),
            ("a", "2026-03-02 05:00:00", 1.0, 1.0, '{"v": 2}', "id-2"),
            (None, None, 1.0, 1.0, '{"v": 0}'),
        ],
    )
    jobs.load_archive(spark, wh, archive)
    batch = raw_frame(
        spark,
        [("a", "2026-03-02 05:00:00", 1.5, 1.0, '{"v": 22}'), ("b", "2026-03-03 05:00:00", 1.0, 1.0, '{"v": 3}')],
    )
    assert jobs.ingest_batch(spark, wh, batch, RUN_TS) == 4
    rows = {(r["location_name"], r["ingest_date"]): r for r in read(spark, wh.raw).collect()}
    assert rows[("a", ts("2026-03-01 00:00:00").date())]["ingest_id"] == "keep-me"
    updated = rows[("a", ts("2026-03-02 00:00:00").date())]
    assert (updated["response_json"], updated["lat"], updated["ingest_id"]) == ('{"v": 22}', 1.5, "id-2")
    assert rows[(None, None)]["response_json"] == '{"v": 0}'
    assert jobs.ingest_batch(spark, wh, batch, RUN_TS) == 4


TABLES = ["raw", "hourly", "daily", "final", "daily_summary", "temp_trends", "location_summary", "final_history"]


def _run(spark, data_dir, stop_after=None, resume=None):
    wh = resume or jobs.Warehouse(new_database(spark, "daily_run"))
    if resume is None:
        jobs.load_archive(spark, wh, read_input(spark, data_dir, "weather_payloads"))
        jobs.load_history(spark, wh, read_input(spark, data_dir, "final_history"))
    log = jobs.daily_run(
        spark,
        wh,
        read_input(spark, data_dir, "payload_batch"),
        read_input(spark, data_dir, "weather_forecasts"),
        RUN_TS,
        stop_after=stop_after,
    )
    return wh, {r["step"]: (r["status"], r["rows_out"]) for r in log.collect()}


def test_daily_run_restarts_to_the_same_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    whole, log = _run(spark, data_dir)
    assert [s for s in jobs.STEPS if log[s][0] == "ok"] == ["ingest", "transform", "union", "validate", "marts"]
    failed = read(spark, whole.model_tests).where("NOT passed").count()
    assert failed > 0 and log["tests"] == ("failed", failed) and log["snapshot"] == ("skipped", None)
    assert log["validate"] == ("ok", 0)
    for stop in ["ingest", "union"]:
        part, first = _run(spark, data_dir, stop_after=stop)
        assert set(first) == set(jobs.STEPS[: jobs.STEPS.index(stop) + 1])
        _, again = _run(spark, data_dir, resume=part)
        assert again == log
        for table in TABLES:
            ok, why = same_bags(
                [tuple(r) for r in read(spark, getattr(part, table)).collect()],
                [tuple(r) for r in read(spark, getattr(whole, table)).collect()],
            )
            assert ok, (stop, table, why)


def test_partitioned_history_equals_the_whole_history_merge(spark):
    from helpers import ts

    from stationflow.operators import history

    def events(rows, load_ts):
        data = [(ts(f"2026-04-01 {h:02d}:00:00"), 1.0, 2.0, v, None, "OBS", ts(load_ts)) for h, v in rows]
        return spark.createDataFrame(data, schemas.FINAL)

    runs = [
        ("2026-04-01 06:00:00", [(1, 10.0), (2, 11.0), (3, None)]),
        ("2026-04-02 06:00:00", [(1, 10.0), (2, 12.0), (4, 1.0)]),
        ("2026-04-02 06:00:00", [(1, 10.0), (2, 12.0), (4, 1.0)]),  # replayed run
        ("2026-04-03 06:00:00", [(2, 13.0), (3, 5.0)]),
    ]
    wh = jobs.Warehouse(new_database(spark, "history_store"))
    jobs.load_history(spark, wh, spark.createDataFrame([], schemas.HISTORY))
    whole = spark.createDataFrame([], schemas.HISTORY)
    for run_ts, rows in runs:
        final = events(rows, run_ts)
        jobs.snapshot_final(spark, wh, run_ts, final=final)
        whole = spark.createDataFrame(history.snapshot(whole, final, run_ts).collect(), schemas.HISTORY)
    ok, why = same_bags([tuple(r) for r in read(spark, wh.final_history).collect()], [tuple(r) for r in whole.collect()])
    assert ok, why
    assert whole.count() == 8
