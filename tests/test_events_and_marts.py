"""The event union, staging, marts and dashboard datasets on hand-checked inputs."""

from __future__ import annotations

from datetime import date

from helpers import ALPHA, G1_DOCUMENT, empty_forecasts, forecast_frame, raw_frame, rows_by, ts

from stationflow.operators import events, marts, payloads
from stationflow.schemas import FINAL

RUN_TS = "2026-04-02 06:00:00"


def _g2_final(spark):
    raw = raw_frame(spark, [(ALPHA[0], "2026-04-02 05:00:00", ALPHA[1], ALPHA[2], G1_DOCUMENT)])
    hourly = payloads.flatten_hourly(payloads.latest_payload_per_location(raw), RUN_TS)
    fc = forecast_frame(
        spark,
        [
            ("2026-04-02 00:00:00", "2026-04-01 00:00:00", 37.25, -121.75, 9.0),
            ("2026-04-02 00:00:00", "2026-04-01 12:00:00", 37.25, -121.75, 11.0),
            ("2026-04-03 00:00:00", "2026-04-01 12:00:00", 37.25, -121.75, 7.0),
        ],
    )
    return events.final_union(hourly, fc, RUN_TS)


def test_union_summary_trends_and_location(spark):
    final = _g2_final(spark)
    assert final.count() == 7
    staging = events.staging_events(final)
    summary = rows_by(marts.daily_summary(staging), "event_date")
    trends = rows_by(marts.temp_trends(marts.daily_means(staging)), "event_date")
    expected = {
        date(2026, 4, 1): (12.0, None, 10.0, 14.0, 2, 0, None, 12.0),
        date(2026, 4, 2): (8.0, 10.0, 8.0, 8.0, 2, 2, 2.0, 10.0),
        date(2026, 4, 3): (None, 7.0, None, None, 0, 1, None, 10.0),
    }
    for day, want in expected.items():
        s, t = summary[(day,)], trends[(day,)]
        got = (
            s["avg_actual_temp"], s["avg_forecast_temp"], s["min_actual_temp"], s["max_actual_temp"],
            s["obs_count"], s["forecast_count"], t["forecast_error"], t["moving_avg_7d_actual"],
        )
        assert got == want, day
    place = marts.location_summary(staging).collect()[0]
    assert place["total_records"] == 7
    assert abs(place["overall_actual_temp"] - 32 / 3) < 1e-12
    assert place["overall_forecast_temp"] == 9.0
    assert (place["min_actual_temp"], place["max_actual_temp"]) == (8.0, 14.0)
    assert (place["total_obs_records"], place["total_forecast_records"]) == (4, 3)


def test_union_keeps_every_row_and_cleans_nan(spark):
    fc = forecast_frame(
        spark,
        [
            ("2026-04-02 00:00:00", "2026-04-01 00:00:00", None, -121.75, float("nan")),
            ("2026-04-02 00:00:00", "2026-04-01 00:00:00", None, -121.75, float("nan")),
            ("2030-01-01 00:00:00", "2026-04-01 00:00:00", 1.0, 2.0, 3.0),
        ],
    )
    hourly = payloads.flatten_hourly(payloads.latest_payload_per_location(raw_frame(spark, [])), RUN_TS)
    final = events.final_union(hourly, fc, RUN_TS).collect()
    assert len(final) == 3
    assert sorted([r["pred_temp_c"] for r in final], key=lambda v: (v is None, v)) == [3.0, None, None]
    assert {r["record_type"] for r in final} == {"FCST"}


def _means_frame(spark, rows):
    schema = "event_date date, lat double, lon double, avg_actual_temp double, avg_forecast_temp double"
    return spark.createDataFrame(rows, schema)


def test_moving_average_counts_rows_not_days(spark):
    days = [(date(2026, 4, d), 1.0, 2.0, float(d), None) for d in range(1, 8)]
    days.append((date(2026, 4, 20), 1.0, 2.0, 8.0, None))
    days.append((date(2026, 4, 21), 1.0, 2.0, None, 5.0))  # forecast-only day takes a slot
    trends = rows_by(marts.temp_trends(_means_frame(spark, days)), "event_date")
    got = [trends[(date(2026, 4, d),)]["moving_avg_7d_actual"] for d in range(1, 8)]
    assert got == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0]
    assert trends[(date(2026, 4, 20),)]["moving_avg_7d_actual"] == 5.0
    assert trends[(date(2026, 4, 21),)]["moving_avg_7d_actual"] == 5.5
    series = marts.dashboard_trend_series(marts.temp_trends(_means_frame(spark, days)), "2026-04-20", None)
    assert [r["moving_avg_7d_actual"] for r in series.orderBy("event_date").collect()] == [5.0, 5.5]


def test_dashboard_bounds_are_inclusive_and_optional(spark):
    staging = events.staging_events(_g2_final(spark))
    summary = marts.daily_summary(staging)
    assert marts.dashboard_range_series(summary, "2026-04-02", "2026-04-02").count() == 1
    assert marts.dashboard_range_series(summary, None, "2026-04-02").count() == 2
    assert marts.dashboard_range_series(summary).count() == 3
    tiles = marts.dashboard_tiles(staging, "2026-04-01", "2026-04-02").collect()[0]
    assert (tiles["avg_temp"], tiles["min_temp"], tiles["max_temp"]) == (32 / 3, 8.0, 14.0)


def test_null_keys_form_their_own_groups(spark):
    rows = [
        (ts("2026-04-02 00:00:00"), None, 1.0, 5.0, None, "OBS", ts(RUN_TS)),
        (ts("2026-04-02 01:00:00"), None, 1.0, 7.0, None, "OBS", ts(RUN_TS)),
        (None, 1.0, 1.0, None, 3.0, "FCST", ts(RUN_TS)),
    ]
    staging = events.staging_events(spark.createDataFrame(rows, FINAL))
    summary = rows_by(marts.daily_summary(staging), "event_date", "lat")
    assert summary[(date(2026, 4, 2), None)]["avg_actual_temp"] == 6.0
    assert summary[(None, 1.0)]["forecast_count"] == 1
    assert empty_forecasts(spark).count() == 0
