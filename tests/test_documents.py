"""Validating, choosing and flattening documents; the daily rollup."""

from __future__ import annotations

import copy

import pytest
from helpers import ALPHA, G1_DOCUMENT, raw_frame, rows_by, ts
from pyspark.sql import functions as F

from stationflow.operators import events, payloads, sizing

RUN_TS = "2026-04-02 06:00:00"


def _g1_variant(**changes):
    doc = copy.deepcopy(G1_DOCUMENT)
    for key, value in changes.items():
        if value is _DROP:
            del doc["hourly"][key]
        else:
            doc["hourly"][key] = value
    return doc


_DROP = object()


def test_payload_flattens_to_hourly_and_daily(spark):
    raw = raw_frame(spark, [(*ALPHA[:1], "2026-04-02 05:00:00", *ALPHA[1:], G1_DOCUMENT)])
    hourly = payloads.flatten_hourly(payloads.latest_payload_per_location(raw), RUN_TS)
    assert hourly.count() == 4
    first = rows_by(hourly, "obs_ts_utc")[(ts("2026-04-01 22:00:00"),)]
    assert first["temp_c"] == 10.0 and first["rel_humidity_pct"] == 80.0 and first["lat"] == 37.25
    assert first["load_ts_utc"] == ts(RUN_TS)
    daily = rows_by(events.daily_rollup(hourly, RUN_TS), "date")
    april_1 = daily[(ts("2026-04-01 00:00:00").date(),)]
    assert (april_1["temp_max"], april_1["temp_min"], april_1["temp_mean"]) == (14.0, 10.0, 12.0)
    assert (april_1["precip_total"], april_1["wind_speed_avg"]) == (0.75, 3.0)
    april_2 = daily[(ts("2026-04-02 00:00:00").date(),)]
    assert (april_2["temp_max"], april_2["temp_min"], april_2["temp_mean"]) == (8.0, 8.0, 8.0)
    assert april_2["precip_total"] == 0.0
    assert april_2["wind_speed_avg"] == 2.0


@pytest.mark.parametrize(
    "document,reason",
    [
        ("this is not json", "not_json"),  # made-up broken text
        ("", "not_json"),
        ({}, "no_hourly"),
        ({"error": True, "reason": "made up"}, "no_hourly"),
        ({"hourly": [1, 2]}, "no_hourly"),
        (_g1_variant(precipitation=_DROP), "missing_array"),
        (_g1_variant(precipitation=None), "missing_array"),
        (_g1_variant(wind_speed_10m=3.0), "missing_array"),
        (_g1_variant(temperature_2m=[10, 14.0, 9.0]), "unequal_lengths"),
        (
            {"hourly": {k: [] for k in ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m",
                                        "precipitation"]}},
            "empty",
        ),
        (_g1_variant(time=["nope", "2026-04-01T23:00", "2026-04-02T00:00", "2026-04-02T01:00"]), "bad_time"),
        (_g1_variant(time=["2026-13-01T22:00", "2026-04-01T23:00", "2026-04-02T00:00", "2026-04-02T01:00"]),
         "bad_time"),
        (_g1_variant(time=["2026-04-01T22:00+02:00", "2026-04-01T23:00", "2026-04-02T00:00", "2026-04-02T01:00"]),
         "bad_time"),
        (_g1_variant(time=["", "2026-04-01T23:00", "2026-04-02T00:00", "2026-04-02T01:00"]), "bad_time"),
        (_g1_variant(temperature_2m=["10", 14.0, None, 8.0]), "bad_value"),
        (_g1_variant(precipitation=[True, 0.25, None, None]), "bad_value"),
    ],
)
def test_bad_documents_get_their_first_reason(spark, document, reason):
    raw = raw_frame(spark, [("alpha", "2026-04-02 05:00:00", 37.25, -121.75, document)])
    assert [r["reason"] for r in payloads.payload_problems(raw).collect()] == [reason]
    latest = payloads.latest_payload_per_location(raw)
    assert payloads.flatten_hourly(latest, RUN_TS).count() == 0


def test_extra_keys_null_times_and_seconds_are_accepted(spark):
    doc = _g1_variant(time=["2026-04-01T22:00:30", None, "2026-04-02T00:00", "2026-04-02T01:00"])
    doc["hourly"]["made_up_extra"] = ["x"]
    doc["units"] = {"temperature_2m": "°C"}
    raw = raw_frame(spark, [("alpha", "2026-04-02 05:00:00", 37.25, -121.75, doc)])
    assert payloads.payload_problems(raw).count() == 0
    hours = payloads.flatten_hourly(payloads.latest_payload_per_location(raw), RUN_TS).collect()
    times = sorted([h["obs_ts_utc"] for h in hours], key=lambda t: (t is None, t))
    assert times[0] == ts("2026-04-01 22:00:30") and times[-1] is None
    assert payloads.hourly_history(raw).count() == 3


def test_latest_picks_newest_and_breaks_ties(spark):
    raw = raw_frame(
        spark,
        [
            ("alpha", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
            ("beta", "2026-04-02 05:00:00", 2.0, 2.0, '{"b": 2}'),
            ("alpha", "2026-04-02 05:00:00", 1.0, 1.0, '{"a": 2}'),
            ("alpha", "2026-04-02 05:00:00", 1.0, 1.0, '{"a": 1}'),
            (None, "2026-04-03 05:00:00", 3.0, 3.0, "{}"),
            ("gamma", None, 3.0, 3.0, "{}"),
        ],
    )
    overall = payloads.latest_payload(raw).collect()
    assert [(r["location_name"], r["ingest_ts_utc"]) for r in overall] == [(None, ts("2026-04-03 05:00:00"))]
    per_location = rows_by(payloads.latest_payload_per_location(raw), "location_name")
    assert set(per_location) == {("alpha",), ("beta",)}
    assert per_location[("alpha",)]["response_json"] == '{"a": 1}'


def test_latest_fails_without_ingest_times(spark):
    raw = raw_frame(spark, [("alpha", None, 1.0, 1.0, "{}")])
    with pytest.raises(Exception, match="no archived document"):
        payloads.latest_payload(raw).collect()


def test_history_takes_newest_document_per_hour(spark):
    old = _g1_variant(temperature_2m=[1.0, 2.0, 3.0, 4.0])
    new = _g1_variant(
        time=["2026-04-02T00:00", "2026-04-02T01:00", "2026-04-02T02:00", "2026-04-02T00:00"],
        temperature_2m=[30.0, 31.0, 32.0, 33.0],
    )
    twin_low = _g1_variant(temperature_2m=[50.0, 50.0, 50.0, 50.0])
    twin_high = _g1_variant(temperature_2m=[60.0, 60.0, 60.0, 60.0])
    twin_high["z"] = 1  # sorts after twin_low as text
    raw = raw_frame(
        spark,
        [
            ("alpha", "2026-04-02 05:00:00", 1.0, 1.0, new),
            ("alpha", "2026-04-01 05:00:00", 1.0, 1.0, old),  # older, arrives later in the table
            ("beta", "2026-04-02 05:00:00", 1.0, 1.0, twin_high),
            ("beta", "2026-04-02 05:00:00", 1.0, 1.0, twin_low),
        ],
    )
    hours = rows_by(payloads.hourly_history(raw), "location_name", "obs_ts_utc")
    assert hours[("alpha", ts("2026-04-01 22:00:00"))]["temp_c"] == 1.0
    assert hours[("alpha", ts("2026-04-02 00:00:00"))]["temp_c"] == 30.0  # first position wins
    assert hours[("alpha", ts("2026-04-02 02:00:00"))]["temp_c"] == 32.0
    assert {hours[("beta", t)]["temp_c"] for (n, t) in hours if n == "beta"} == {50.0}
    daily = rows_by(events.daily_history(payloads.hourly_history(raw)), "location_name", "date")
    assert daily[("alpha", ts("2026-04-02 00:00:00").date())]["hours"] == 3


def test_larger_archives_are_parsed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 200, raising=False)
    raw = raw_frame(spark, [(f"station {i}", "2026-04-01 06:00:00", 1.0, 2.0, G1_DOCUMENT) for i in range(20)])
    assert payloads.checked_documents(raw).rdd.getNumPartitions() >= 20
    history = payloads.hourly_history(raw)
    assert history.count() == 80
    assert history.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 30


def test_documents_of_one_busy_station_are_parsed_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 4 * len(G1_DOCUMENT))
    raw = raw_frame(spark, [("busy", f"2026-04-01 06:{i:02d}:00", 1.0, 2.0, G1_DOCUMENT) for i in range(60)])
    per_task = payloads.checked_documents(raw).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 30
    newest = payloads.hourly_history(raw).select("source_ingest_ts_utc").distinct().collect()
    assert [r[0] for r in newest] == [ts("2026-04-01 06:59:00")]


def test_history_of_temperatures_leaves_other_measures_out(spark):
    raw = raw_frame(spark, [("alpha", "2026-04-01 06:00:00", 1.0, 2.0, G1_DOCUMENT)])
    whole, part = payloads.hourly_history(raw), payloads.hourly_history(raw, payloads.TEMPERATURE)
    assert not set(part.columns) & {"rel_humidity_pct", "wind_speed_ms", "precip_mm"}
    assert sorted(map(str, part.collect())) == sorted(map(str, whole.select(*part.columns).collect()))
