"""Forecast skill, the learned forecaster, bias correction and the approximate aggregates."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest
from helpers import data_root
from helpers import forecast_frame, raw_frame, ts
from pyspark.sql import functions as F

from stationflow.operators import forecasts, payloads, sizing
from stationflow.plans import queries as Q, runs
from stationflow.sources.tables import read_input

CUTOFF = "2026-03-29 00:00:00"


def _medium():
    return os.path.join(data_root(), "sf0.01")


def test_latest_forecast_tie_rules(spark):
    fc = forecast_frame(
        spark,
        [
            ("2026-04-02 00:00:00", "2026-04-01 00:00:00", 1.0, 1.0, 5.0),
            ("2026-04-02 00:00:00", "2026-04-01 12:00:00", 1.0, 1.0, 6.0, "m", "1", "2026-04-01 13:00:00"),
            ("2026-04-02 00:00:00", "2026-04-01 12:00:00", 1.0, 1.0, 7.0, "m", "1", "2026-04-01 14:00:00"),
            ("2026-04-02 00:00:00", "2026-04-01 12:00:00", 1.0, 1.0, None, "m", "1", "2026-04-01 14:00:00"),
            ("2026-04-02 00:00:00", "2026-04-03 00:00:00", 2.0, 1.0, float("nan")),
            ("2026-04-02 00:00:00", "2026-04-03 00:00:00", None, 1.0, 1.0),
        ],
    )
    rows = {r["lat"]: r for r in forecasts.latest_forecast_per_hour(fc).collect()}
    assert set(rows) == {1.0, 2.0}
    assert rows[1.0]["pred_temp_c"] == 7.0 and rows[1.0]["load_ts_utc"] == ts("2026-04-01 14:00:00")
    assert rows[2.0]["pred_temp_c"] is None


def test_pairs_use_the_mean_of_co_located_stations(spark):
    doc_a = {"hourly": {"time": ["2026-04-01T00:00"], "temperature_2m": [10.0], "relative_humidity_2m": [1],
                        "wind_speed_10m": [1], "precipitation": [0]}}
    doc_b = {"hourly": {"time": ["2026-04-01T00:00"], "temperature_2m": [12.0], "relative_humidity_2m": [1],
                        "wind_speed_10m": [1], "precipitation": [0]}}
    raw = raw_frame(spark, [("a", "2026-04-01 05:00:00", 1.0, 1.0, doc_a), ("b", "2026-04-01 05:00:00", 1.0, 1.0, doc_b)])
    fc = forecast_frame(
        spark,
        [
            ("2026-04-01 00:00:00", "2026-03-31 14:30:00", 1.0, 1.0, 13.0),
            ("2026-04-01 00:00:00", "2026-03-31 14:30:00", 1.0, 1.0, 13.0),
            ("2026-04-01 00:00:00", "2026-04-01 01:00:00", 1.0, 1.0, 9.0),
        ],
    )
    pairs = {r["lead_hours"]: r for r in forecasts.paired_forecast_errors(fc, payloads.hourly_history(raw)).collect()}
    assert set(pairs) == {9, -1}
    assert (pairs[9]["obs_temp_c"], pairs[9]["error"]) == (11.0, 2.0)
    skill = forecasts.forecast_error_by_lead(forecasts.paired_forecast_errors(fc, payloads.hourly_history(raw)))
    assert {r["lead_hours"]: r["rmse"] for r in skill.collect()} == {9: 2.0, -1: 2.0}


def _most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_more_forecasts_are_paired_and_blended_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    hours = [f"2026-04-{day:02d}T{hour:02d}:00" for day in (1, 2, 3) for hour in range(24)]
    measures = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
    raw = raw_frame(spark, [("a", "2026-04-04 00:00:00", 0.0, 1.0, {"hourly": {"time": hours, **{m: [1.0] * 72 for m in measures}}})])
    # The station's latitude of zero equals the forecasts' negative zero.
    fc = forecast_frame(spark, [(h.replace("T", " ") + ":00", "2026-03-31 12:00:00", -0.0, 1.0, 3.0) for h in hours] * 2)
    pairs = forecasts.paired_forecast_errors(fc, payloads.hourly_history(raw))
    assert [(r["error"], r["count"]) for r in pairs.groupBy("error").count().collect()] == [(2.0, 72)]
    assert _most_in_a_task(pairs) < 20
    cutoff = "2026-04-01 00:00:00"
    blended = forecasts.blend_forecasts(fc, forecasts.fit_blend(pairs, cutoff), cutoff)
    assert blended.count() == 72 and _most_in_a_task(blended) < 20


def test_forecaster_beats_persistence_on_held_out_days(spark):
    history = payloads.hourly_history(read_input(spark, _medium(), "weather_payloads"))
    levels, shapes = forecasts.fit_level_shape(history, CUTOFF)
    predicted = forecasts.forecast_level_shape(levels, shapes, CUTOFF, CUTOFF, "2026-03-30 23:00:00")
    assert predicted.where(F.col("pred_temp_c").isNull()).count() == 0
    assert predicted.count() == levels.count() * 48
    observed = (
        history.where(F.col("temp_c").isNotNull() & F.col("lat").isNotNull())
        .groupBy("lat", "lon", F.col("obs_ts_utc").alias("forecast_ts_utc"))
        .agg(F.avg("temp_c").alias("obs"))
    )
    persistence = (
        history.where(F.to_date("obs_ts_utc") == F.lit("2026-03-28").cast("date"))
        .groupBy("lat", "lon", F.hour("obs_ts_utc").alias("hour"))
        .agg(F.avg("temp_c").alias("persist"))
    )
    scored = (
        predicted.join(observed, ["lat", "lon", "forecast_ts_utc"])
        .withColumn("hour", F.hour("forecast_ts_utc"))
        .join(persistence, ["lat", "lon", "hour"], "left")
        .agg(
            F.avg(F.abs(F.col("pred_temp_c") - F.col("obs"))).alias("model"),
            F.avg(F.abs(F.col("persist") - F.col("obs"))).alias("persistence"),
        )
        .collect()[0]
    )
    assert scored["model"] <= scored["persistence"] and scored["model"] < 3.0


def test_bias_correction_does_not_worsen_rmse(spark):
    corrected = Q.forecast_bias_correction(spark, _medium())
    score = corrected.agg(
        F.sqrt(F.avg((F.col("corrected_temp_c") - F.col("obs_temp_c")) ** 2)).alias("after"),
        F.sqrt(F.avg((F.col("pred_temp_c") - F.col("obs_temp_c")) ** 2)).alias("before"),
        F.min("forecast_ts_utc").alias("first"),
        F.count_if(F.col("corrected_temp_c").isNull()).alias("nulls"),
    ).collect()[0]
    assert score["after"] <= score["before"]
    assert score["first"] >= ts("2026-03-15 00:00:00") and score["nulls"] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent_of_rank(spark, scale):
    staging = Q.staging_events(spark, os.path.join(data_root(), scale))
    values = defaultdict(list)
    for r in staging.where((F.col("record_type") == "OBS") & F.col("temp_c").isNotNull()).collect():
        values[(r["lat"], r["lon"])].append(r["temp_c"])
    for row in forecasts.temperature_quantiles_by_location(staging).collect():
        group = sorted(values[(row["lat"], row["lon"])])
        n = len(group)
        assert row["n"] == n
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            lo, hi = bisect.bisect_left(group, row[name]), bisect.bisect_right(group, row[name])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (name, row, lo, hi, n)


def test_distinct_places_within_five_percent(spark):
    staging = Q.staging_events(spark, _medium())
    exact = {}
    for tag, name in [("OBS", "obs_places"), ("FCST", "fcst_places")]:
        counted = (
            staging.where((F.col("record_type") == tag) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy("event_date")
            .agg(F.count_distinct("lat", "lon").alias("n"))
            .collect()
        )
        exact[name] = {r["event_date"]: r["n"] for r in counted}
    for row in forecasts.daily_distinct_places(staging).collect():
        for name in ["obs_places", "fcst_places"]:
            want = exact[name].get(row["event_date"], 0)
            assert abs(row[name] - want) <= 0.05 * want


def test_forecaster_is_fitted_on_stored_hours(spark, sf_small, monkeypatch):
    plans, fit = [], forecasts.fit_level_shape
    text = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(forecasts, "fit_level_shape", lambda hours, cutoff: plans.append(text(hours)) or fit(hours, cutoff))
    assert runs.train_temperature_forecaster(spark, sf_small).count() > 0
    assert len(plans) == 1 and "parse_json" not in plans[0] and "response_json" not in plans[0]
