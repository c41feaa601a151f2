"""Streams over arriving files equal the batch results, whatever the split, and survive restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import same_bags
from helpers import ALPHA, G1_DOCUMENT, data_root, forecast_frame, raw_frame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import forecasts, payloads, upsert
from stationflow.sources.tables import new_database, read, read_input, refresh
from stationflow.streaming import streams


def _arrive(df, folder, parts, seed):
    df.repartition(parts).sortWithinPartitions(F.rand(seed)).write.mode("append").parquet(folder)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_forecast_streams_equal_batch_after_a_restart(spark):
    data = os.path.join(data_root(), "odd")
    fc = read_input(spark, data, "weather_forecasts")
    first, second = fc.randomSplit([0.3, 0.7], 5)
    folder = tempfile.mkdtemp(prefix="stream-")
    db = new_database(spark, "streams")
    for part in (first, second):
        _arrive(part, f"{folder}/in", 3, 1)
        streams.forecast_daily_stream(spark, f"{folder}/in", f"{db}.daily", f"{folder}/ck_daily", 2)
        streams.latest_forecast_stream(spark, f"{folder}/in", f"{db}.latest", f"{folder}/ck_latest", 2)
    clean = forecasts.clean_forecasts(fc)
    batch_daily = clean.groupBy(F.to_date("forecast_ts_utc").alias("event_date"), "lat", "lon").agg(
        F.avg("pred_temp_c").alias("avg_forecast_temp"), F.count(F.lit(1)).alias("forecast_count")
    )
    ok, why = same_bags(_rows(streams.forecast_daily_rows(spark, f"{db}.daily")), _rows(batch_daily))
    assert ok, why
    ok, why = same_bags(_rows(streams.latest_forecast_rows(spark, f"{db}.latest")), _rows(forecasts.latest_forecast_per_hour(fc)))
    assert ok, why
    # Running again with nothing new changes nothing.
    streams.latest_forecast_stream(spark, f"{folder}/in", f"{db}.latest", f"{folder}/ck_latest", 2)
    ok, why = same_bags(_rows(streams.latest_forecast_rows(spark, f"{db}.latest")), _rows(forecasts.latest_forecast_per_hour(fc)))
    assert ok, why


def test_document_streams_equal_batch_whatever_the_split(spark):
    data = os.path.join(data_root(), "odd")
    archive = read_input(spark, data, "weather_payloads")
    batch = read_input(spark, data, "payload_batch")
    folder = tempfile.mkdtemp(prefix="stream-")
    db = new_database(spark, "doc_streams")
    refresh(archive, f"{db}.base", allow_empty=True, ddl=schemas.RAW)
    late, early = archive.randomSplit([0.5, 0.5], 9)
    for part in (early, late):
        _arrive(part, f"{folder}/docs", 3, 2)
        streams.hourly_history_stream(spark, f"{folder}/docs", archive, f"{db}.hourly", f"{folder}/ck_hourly", 2)
    ok, why = same_bags(
        _rows(streams.hourly_history_rows(spark, f"{db}.hourly")), _rows(payloads.hourly_history(archive))
    )
    assert ok, why
    b1, b2 = batch.randomSplit([0.5, 0.5], 4)
    for part in (b1, b2):
        _arrive(part, f"{folder}/batch", 2, 3)
        streams.payload_upsert_stream(
            spark, f"{folder}/batch", f"{db}.base", f"{db}.received", f"{db}.raw", f"{folder}/ck_upsert", 1
        )
    ok, why = same_bags(_rows(streams.archive_rows(spark, f"{db}.raw")), _rows(upsert.upsert(archive, batch)))
    assert ok, why


def _counted(monkeypatch):
    """The tables that streams rewrite from now on, one entry for each time."""
    tables, replace = [], streams.replace_partitions
    monkeypatch.setattr(streams, "replace_partitions", lambda df, table, *a, **k: tables.append(table) or replace(df, table, *a, **k))
    return tables


def test_hours_of_several_micro_batches_are_merged_once(spark, monkeypatch):
    folder, db = tempfile.mkdtemp(prefix="stream-"), new_database(spark, "merged_hours")
    days = ["2026-04-01 06:00:00", "2026-04-02 06:00:00", "2026-04-03 06:00:00"]
    archive = raw_frame(spark, [(*ALPHA[:1], day, *ALPHA[1:], G1_DOCUMENT) for day in days])
    for day in reversed(days):
        archive.where(F.col("ingest_ts_utc") == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    rewritten = _counted(monkeypatch)
    streams.hourly_history_stream(spark, f"{folder}/in", archive, f"{db}.hourly", f"{folder}/checkpoint")
    assert rewritten == [f"{db}.hourly"]
    ok, why = same_bags(_rows(streams.hourly_history_rows(spark, f"{db}.hourly")), _rows(payloads.hourly_history(archive)))
    assert ok, why


def test_documents_of_several_micro_batches_are_upserted_once(spark, monkeypatch):
    folder, db = tempfile.mkdtemp(prefix="stream-"), new_database(spark, "merged_documents")
    base = raw_frame(spark, [(*ALPHA[:1], "2026-04-01 06:00:00", *ALPHA[1:], "{}")])
    refresh(base, f"{db}.base", ddl=schemas.RAW)
    # The third file brings a second version of the second one's document, so neither is applied.
    texts = [("2026-04-01 06:00:00", '{"v": 1}'), ("2026-04-01 07:00:00", '{"v": 2}'), ("2026-04-01 07:00:00", '{"v": 3}')]
    arriving = [raw_frame(spark, [(*ALPHA[:1], at, *ALPHA[1:], text)]) for at, text in texts]
    for file in arriving:
        file.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    rewritten = _counted(monkeypatch)
    streams.payload_upsert_stream(spark, f"{folder}/in", f"{db}.base", f"{db}.received", f"{db}.raw", f"{folder}/checkpoint")
    assert sorted(rewritten) == [f"{db}.raw", f"{db}.raw", f"{db}.received"]  # The archive is first filled from its base.
    assert [r["response_json"] for r in streams.archive_rows(spark, f"{db}.raw").collect()] == ['{"v": 1}']


def test_forecasts_kept_by_a_stopped_run_are_merged_by_the_next(spark, monkeypatch):
    folder, db = tempfile.mkdtemp(prefix="stream-"), new_database(spark, "merged_forecasts")
    issues = ["2026-04-01 03:00:00", "2026-04-01 01:00:00", "2026-04-01 02:00:00"]
    for n, issued in enumerate(issues):
        row = forecast_frame(spark, [("2026-04-02 00:00:00", issued, 1.0, 2.0, float(n))])
        row.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    run = lambda: streams.latest_forecast_stream(spark, f"{folder}/in", f"{db}.latest", f"{folder}/checkpoint")

    def stopped(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(streams, "replace_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            run()
    rewritten = _counted(monkeypatch)
    run()
    assert rewritten == [f"{db}.latest"]
    assert [r["pred_temp_c"] for r in streams.latest_forecast_rows(spark, f"{db}.latest").collect()] == [0.0]


def test_forecasts_of_several_micro_batches_are_grouped_once(spark, monkeypatch):
    folder, db = tempfile.mkdtemp(prefix="stream-"), new_database(spark, "grouped_forecasts")
    for n in range(3):
        row = forecast_frame(spark, [("2026-04-02 00:00:00", f"2026-04-01 0{n}:00:00", 1.0, 2.0, float(n))])
        row.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    calls, latest = [], forecasts.latest_forecast_per_hour
    monkeypatch.setattr(forecasts, "latest_forecast_per_hour", lambda rows: calls.append(1) or latest(rows))
    streams.latest_forecast_stream(spark, f"{folder}/in", f"{db}.latest", f"{folder}/checkpoint")
    assert len(calls) == 1
    assert [r["pred_temp_c"] for r in streams.latest_forecast_rows(spark, f"{db}.latest").collect()] == [2.0]
