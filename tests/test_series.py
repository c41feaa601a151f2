"""Hourly series without gaps and in real UTC, and forecasts compared with persistence."""

from __future__ import annotations

from helpers import ALPHA, forecast_frame, raw_frame, ts

from stationflow.operators import forecasts, payloads, series


def document(times, temps, wind=36.0, **fields):
    """A made-up document; ``fields`` are its top-level fields."""
    n = len(times)
    arrays = {"time": times, "temperature_2m": temps, "relative_humidity_2m": [None] * n,
              "wind_speed_10m": [wind] * n, "precipitation": [None] * n}
    return {"hourly": arrays, **fields}


def units(offset, unit):
    return {"utc_offset_seconds": offset, "hourly_units": {"wind_speed_10m": unit}}


def test_gaps_are_filled_along_a_straight_line(spark):
    times = ["2025-12-31T23:00", "2026-01-01T01:00", "2026-01-01T01:30", "2026-01-01T02:00", "2026-01-01T04:00", "2026-01-01T05:00"]
    name, lat, lon = ALPHA
    raw = raw_frame(spark, [(name, "2026-01-02 00:00:00", lat, lon, document(times, [0.0, 1.0, 50.0, None, 4.0, None]))])
    found = series.complete_hourly(payloads.hourly_history(raw), "2026-01-01", "2026-01-02").orderBy("hour_ts").collect()
    assert [(r["hour_ts"].hour, r["temp_c"], r["interpolated"], r["gap_hours"]) for r in found] == [
        (1, 1.0, False, None), (2, 2.0, True, 3), (3, 3.0, True, 3), (4, 4.0, False, None)
    ]


def test_documents_meet_in_utc_across_a_clock_change(spark):
    name, lat, lon = ALPHA
    at = lambda hour: [f"2026-03-29T{hour:02d}:00"]
    raw = raw_frame(spark, [
        (name, "2026-03-29 01:00:00", lat, lon, document(at(1), [1.0], **units(3600, "km/h"))),
        (name, "2026-03-29 02:00:00", lat, lon, document(at(2), [2.0], **units(7200, "m/s"))),
        # Newer, but without a usable offset or wind unit.
        (name, "2026-03-29 03:00:00", lat, lon, document(at(0), [3.0], **units("0", "km/h"))),
        (name, "2026-03-29 04:00:00", lat, lon, document(at(0), [4.0], **units(86401, "km/h"))),
        (name, "2026-03-29 05:00:00", lat, lon, document(at(0), [5.0], **units(0.5, "km/h"))),
        (name, "2026-03-29 06:00:00", lat, lon, document(at(0), [6.0], **units(0, "mph"))),
        (name, "2026-03-29 07:00:00", lat, lon, document(at(0), [7.0])),
        (name, "2026-03-29 08:00:00", lat, lon, "[]"),
        ("beta", "2026-03-29 01:00:00", lat, lon, document(at(0), [1.0], **units(3600, "km/h"))),
    ])
    documents = series.with_units(payloads.checked_documents(raw))
    found = {(r["location_name"], r["utc_ts"]): (r["temp_c"], r["wind_speed_ms"]) for r in series.utc_hourly_history(documents).collect()}
    assert found == {(name, ts("2026-03-29 00:00:00")): (2.0, 36.0), ("beta", ts("2026-03-28 23:00:00")): (1.0, 10.0)}
    reasons = [r["reason"] for r in payloads.problem_rows(documents, ["ingest_ts_utc"]).orderBy("ingest_ts_utc").collect()]
    assert reasons == [series.BAD_OFFSET] * 3 + [series.BAD_WIND_UNIT, series.BAD_OFFSET, "no_hourly"]


def test_persistence_uses_only_what_was_observed_before_the_issue(spark):
    name, lat, lon = ALPHA
    times = [f"2026-01-01T{h:02d}:00" for h in (0, 1, 5)]
    history = payloads.hourly_history(raw_frame(spark, [(name, "2026-01-02 00:00:00", lat, lon, document(times, [10.0, 14.0, 16.0]))]))
    fc = forecast_frame(spark, [
        ("2026-01-01 05:00:00", "2026-01-01 01:00:00", lat, lon, 13.0),  # knows 10 degrees, not the 14 of its own hour
        ("2026-01-01 05:00:00", "2026-01-01 00:00:00", lat, lon, 13.0),  # nothing observed before
        ("2026-01-01 01:00:00", "2026-01-01 05:00:00", lat, lon, 14.0),  # issued after its hour
    ])
    pairs = forecasts.paired_forecast_errors(fc, history)
    found = forecasts.skill_over_persistence(pairs, fc, forecasts.observed_by_place_hour(history)).collect()
    assert [tuple(r) for r in found] == [("m", 4, 1, 3.0, 6.0, 0.75)]
