"""Repairing the history, retiring documents and refreshing trends: stopped half way, and done twice."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import history, payloads
from stationflow.plans import jobs, runs
from stationflow.plans.queries import DEFAULT_RUN_TS, final_union
from stationflow.sources.tables import new_database, read, read_input, refresh, replace_partitions


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def rounded(df):
    """Rows with numbers cut to 6 decimals: sums may be added up in another order."""
    return bag(df.select(*[F.round(c, 6) if t == "double" else c for c, t in df.dtypes]))


def stop_at_call(monkeypatch, name, number):
    """Make the ``number``-th call that ``jobs`` makes to ``name`` fail, as a lost driver would."""
    real, calls = getattr(jobs, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == number:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, name, stopping)


def test_partitions_named_as_emptied_lose_their_rows(spark):
    wh = jobs.Warehouse(new_database(spark))
    rows = lambda *values: spark.createDataFrame(list(values), "v int, day date")
    day = lambda n: date(2026, 1, n)
    replace_partitions(rows((1, day(1)), (2, day(2)), (3, None), (4, day(4))), wh.t, "day", "v int, day date")
    written = replace_partitions(rows((5, day(2))), wh.t, "day", "v int, day date", emptied=rows((0, day(1)), (0, day(2)), (0, None)))
    assert written == 1 and bag(read(spark, wh.t)) == bag(rows((5, day(2)), (4, day(4))))


def test_a_repaired_history_is_the_same_before_the_run_and_when_repaired_again(spark, odd_dir):
    wh = jobs.Warehouse(new_database(spark))
    before = read_input(spark, odd_dir, "final_history")
    jobs.load_history(spark, wh, before)
    jobs.snapshot_final(spark, wh, DEFAULT_RUN_TS, final=final_union(spark, odd_dir))  # a later run, undone too
    final = final_union(spark, odd_dir, runs.BAD_RUN)
    jobs.redo_snapshot(spark, wh, runs.BAD_RUN, final)
    once = bag(read(spark, wh.final_history))
    for moment in ["2026-03-29 06:00:00", "2026-03-30 06:00:00", "2026-03-31 05:59:59"]:
        assert bag(history.history_as_of(read(spark, wh.final_history), moment)) == bag(history.history_as_of(before, moment))
    assert read(spark, wh.final_history).where(F.col("valid_to") > runs.BAD_RUN).isEmpty()
    jobs.redo_snapshot(spark, wh, runs.BAD_RUN, final)
    assert bag(read(spark, wh.final_history)) == once


@pytest.mark.parametrize("stop", [None, ("replace_partitions", 1), ("replace_partitions", 2), ("refresh", 3)])
def test_retiring_loses_and_repeats_no_row(spark, odd_dir, monkeypatch, stop):
    wh = jobs.Warehouse(new_database(spark))
    archive = read_input(spark, odd_dir, "weather_payloads")
    jobs.load_archive(spark, wh, archive)
    if stop:
        with monkeypatch.context() as patch:
            stop_at_call(patch, *stop)
            with pytest.raises(KeyboardInterrupt):
                jobs.retire_documents(spark, wh)
    assert jobs.retire_documents(spark, wh) > 0
    stays, cold = jobs.read_archive(spark, wh), read(spark, wh.raw_cold).select(*jobs.RAW_COLUMNS)
    assert bag(stays) + bag(cold) == bag(archive)
    assert bag(payloads.hourly_history(stays)) == bag(payloads.hourly_history(archive))
    assert jobs.retire_documents(spark, wh) == 0
    assert read(spark, wh.raw_cold).count() == cold.count()


def test_refreshed_trends_catch_up_after_a_failure_and_then_stay(spark, odd_dir, monkeypatch):
    wh = jobs.Warehouse(new_database(spark))
    jobs.load_archive(spark, wh, read_input(spark, odd_dir, "weather_payloads"))
    refresh(read_input(spark, odd_dir, "weather_forecasts"), wh.forecast, ddl=schemas.FORECASTS)
    jobs.build_history_trends(spark, wh)
    built = rounded(read(spark, wh.history_trends))
    batch = read_input(spark, odd_dir, "payload_batch")
    with monkeypatch.context() as patch:
        patch.setattr(payloads, "merge_readings", lambda found: 1 / 0)  # after the ingest, before the mart
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_history_trends(spark, wh, batch, DEFAULT_RUN_TS)
    assert rounded(read(spark, wh.history_trends)) == built
    jobs.refresh_history_trends(spark, wh, batch, DEFAULT_RUN_TS)
    refreshed = rounded(read(spark, wh.history_trends))
    assert refreshed != built
    jobs.refresh_history_trends(spark, wh, batch, DEFAULT_RUN_TS)
    assert rounded(read(spark, wh.history_trends)) == refreshed
    jobs.build_history_trends(spark, wh)
    assert rounded(read(spark, wh.history_trends)) == refreshed
