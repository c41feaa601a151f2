"""Type-2 history: transitions, quarantine, replay, reconstruction and counts."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import ts
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import history
from stationflow.plans import jobs
from stationflow.sources.tables import new_database

RUN_1 = "2026-04-01 06:00:00"
RUN_2 = "2026-04-02 06:00:00"


def _final(spark, rows, load_ts):
    """Events from (hour, temp) pairs: key k<n> is hour n at one place."""
    data = [
        (ts(f"2026-04-01 {hour:02d}:00:00"), 37.25, -121.75, temp, None, "OBS", ts(load_ts)) for hour, temp in rows
    ]
    return spark.createDataFrame(data, schemas.FINAL)


def _empty_history(spark):
    return spark.createDataFrame([], schemas.HISTORY)


def _versions(df):
    return Counter((r["event_ts_utc"].hour, r["temp_c"], r["valid_from"], r["valid_to"]) for r in df.collect())


@pytest.mark.parametrize("restamp,total", [(False, 7), (True, 8)])
def test_snapshot_transitions(spark, restamp, total):
    run_1 = _final(spark, [(1, 10.0), (2, 11.0), (3, None), (4, 7.0)], RUN_1)
    first = history.snapshot(_empty_history(spark), run_1, RUN_1)
    load_2 = RUN_2 if restamp else RUN_1
    run_2 = _final(spark, [(1, 10.0), (2, 12.0), (3, 5.0), (5, 9.0)], load_2)
    second = history.snapshot(first, run_2, RUN_2)
    rows = second.collect()
    assert len(rows) == total
    assert sum(1 for r in rows if r["valid_to"] is None) == 5
    versions = Counter(r["event_ts_utc"].hour for r in rows)
    assert versions[1] == (2 if restamp else 1) and versions[2] == 2 and versions[3] == 2
    assert versions[4] == 1 and versions[5] == 1
    closed = [r for r in rows if r["valid_to"] is not None]
    assert all(r["valid_to"] == ts(RUN_2) for r in closed)
    assert [r["valid_to"] for r in rows if r["event_ts_utc"].hour == 4] == [None]


def test_snapshot_key_text(spark):
    one = history.snapshot_first_run(_final(spark, [(22, 10.0)], RUN_1), RUN_1).collect()[0]
    assert one["snapshot_key"] == "2026-04-01 22:00:00-37.25--121.75-OBS"
    tiny = spark.createDataFrame(
        [(ts("2026-04-01 00:00:00"), 0.0001, 12345678.5, None, 1.0, "FCST", ts(RUN_1))], schemas.FINAL
    )
    key = history.snapshot_first_run(tiny, RUN_1).collect()[0]["snapshot_key"]
    assert key == "2026-04-01 00:00:00-0.0001-12345678.5-FCST"


def test_replay_changes_nothing_and_values_only_keeps_versions(spark):
    run_1 = _final(spark, [(1, 10.0), (2, 11.0)], RUN_1)
    first = history.snapshot(_empty_history(spark), run_1, RUN_1)
    assert _versions(history.snapshot(first, run_1, RUN_1)) == _versions(first)
    restamped = _final(spark, [(1, 10.0), (2, 11.0)], RUN_2)
    kept = history.snapshot(first, restamped, RUN_2, check_cols=schemas.VALUE_COLUMNS)
    assert _versions(kept) == _versions(first)


def test_repeated_and_null_keys_are_quarantined(spark):
    rows = [
        (ts("2026-04-01 01:00:00"), 1.0, 2.0, 5.0, None, "OBS", ts(RUN_1)),
        (ts("2026-04-01 01:00:00"), 1.0, 2.0, 6.0, None, "OBS", ts(RUN_1)),
        (ts("2026-04-01 02:00:00"), None, 2.0, 5.0, None, "OBS", ts(RUN_1)),
        (ts("2026-04-01 03:00:00"), 1.0, 2.0, 5.0, None, "OBS", ts(RUN_1)),
    ]
    final = spark.createDataFrame(rows, schemas.FINAL)
    opened = history.snapshot(_empty_history(spark), final, RUN_1).collect()
    assert [r["event_ts_utc"].hour for r in opened] == [3]
    conflicts = {(r["event_ts_utc"].hour, r["rows"], r["distinct_values"], r["snapshot_key"])
                 for r in history.snapshot_key_conflicts(final).collect()}
    assert conflicts == {(1, 2, 2, "2026-04-01 01:00:00-1.0-2.0-OBS"), (2, 1, 1, None)}


def test_run_time_before_an_open_version_is_rejected(spark):
    first = history.snapshot(_empty_history(spark), _final(spark, [(1, 10.0)], RUN_2), RUN_2)
    with pytest.raises(Exception, match="not after an open version"):
        history.snapshot(first, _final(spark, [(1, 11.0)], RUN_1), RUN_1).collect()


def test_as_of_current_and_change_counts_agree_with_brute_force(spark):
    run_1 = _final(spark, [(1, 10.0), (2, 11.0), (3, 1.0)], RUN_1)
    run_2 = _final(spark, [(1, 10.5), (2, 11.0), (4, 2.0)], RUN_2)
    run_3 = "2026-04-03 06:00:00"
    hist = history.snapshot(history.snapshot(_empty_history(spark), run_1, RUN_1), run_2, RUN_2)
    hist = history.snapshot(hist, _final(spark, [(1, 12.0)], run_3), run_3)
    rows = hist.collect()
    times = sorted({r["valid_from"] for r in rows} | {r["valid_to"] for r in rows if r["valid_to"]})
    counts = {r["run_ts"]: r for r in history.history_change_counts(hist).collect()}
    for t in times:
        opened = sum(1 for r in rows if r["valid_from"] == t)
        closed = sum(1 for r in rows if r["valid_to"] == t)
        live = sum(1 for r in rows if r["valid_from"] <= t and (r["valid_to"] is None or r["valid_to"] > t))
        assert (counts[t]["opened"], counts[t]["closed"], counts[t]["open_after"]) == (opened, closed, live)
    as_of = history.history_as_of(hist, "2026-04-01 12:00:00").collect()
    assert sorted(r["temp_c"] for r in as_of) == [1.0, 10.0, 11.0]
    assert len(history.current_history(hist.unionByName(hist)).collect()) == 4


def test_a_snapshot_works_out_its_events_once(spark):
    wh, read_rows = jobs.Warehouse(new_database(spark, "one_pass")), spark.sparkContext.accumulator(0)

    def seen(value: float) -> float:
        read_rows.add(1)
        return value

    at = F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")
    events = spark.range(6).select(
        at.alias("event_ts_utc"), F.col("id").cast("double").alias("lat"), F.lit(1.0).alias("lon"),
        F.udf(seen, "double")(F.col("id").cast("double")).alias("temp_c"), F.lit(None).cast("double").alias("pred_temp_c"),
        F.lit("OBS").alias("record_type"), at.alias("load_ts_utc"),
    )
    assert jobs.snapshot_final(spark, wh, "2026-04-01 06:00:00", final=events) == 6
    assert read_rows.value == 6
