"""Read-only queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` plus optional parameters, reads the
Parquet inputs it needs from ``data_dir`` and returns a lazy DataFrame.  The
defaults describe one daily run: documents up to ``DEFAULT_RUN_TS`` and the
dashboard's default date window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import events, forecasts, history, marts, payloads, quality, series
from stationflow.sources.tables import read_input

DEFAULT_RUN_TS = "2026-04-01 06:00:00"
DASHBOARD_START = "2026-03-10"
DASHBOARD_END = "2026-03-20"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_payloads")


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_forecasts")


# -- documents -------------------------------------------------------------


def latest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.latest_payload(_raw(spark, data_dir))


def latest_payload_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.latest_payload_per_location(_raw(spark, data_dir))


def payload_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_problems(_raw(spark, data_dir))


def payload_problem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_problem_summary(_raw(spark, data_dir))


def hourly_flatten(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    latest = payloads.latest_payload_per_location(_raw(spark, data_dir))
    return payloads.flatten_hourly(latest, run_ts)


def hourly_history_all_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.hourly_history(_raw(spark, data_dir))


def daily_history_all_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.daily_history(payloads.hourly_history(_raw(spark, data_dir)))


def complete_hourly_series(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-03-31") -> DataFrame:
    """Gapless hourly temperatures per location, interpolated hours marked."""
    return series.complete_hourly(payloads.hourly_history(_raw(spark, data_dir)), start, end)


# -- hourly, daily and events ---------------------------------------------------


def daily_rollup(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return events.daily_rollup(hourly_flatten(spark, data_dir, run_ts), run_ts)


def daily_table_rows(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return events.daily_table_rows(daily_rollup(spark, data_dir, run_ts))


def final_union(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return events.final_union(hourly_flatten(spark, data_dir, run_ts), _forecasts(spark, data_dir), run_ts)


def staging_events(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return events.staging_events(final_union(spark, data_dir, run_ts))


# -- marts and dashboards --------------------------------------------------------


def daily_summary(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return marts.daily_summary(staging_events(spark, data_dir, run_ts))


def location_summary(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return marts.location_summary(staging_events(spark, data_dir, run_ts))


def daily_means(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return marts.daily_means(staging_events(spark, data_dir, run_ts))


def temp_trends(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return marts.temp_trends(daily_means(spark, data_dir, run_ts))


def dashboard_trend_series(
    spark: SparkSession, data_dir: str, start=DASHBOARD_START, end=DASHBOARD_END, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    return marts.dashboard_trend_series(temp_trends(spark, data_dir, run_ts), start, end)


def dashboard_range_series(
    spark: SparkSession, data_dir: str, start=DASHBOARD_START, end=DASHBOARD_END, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    return marts.dashboard_range_series(daily_summary(spark, data_dir, run_ts), start, end)


def dashboard_tiles(
    spark: SparkSession, data_dir: str, start=DASHBOARD_START, end=DASHBOARD_END, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    return marts.dashboard_tiles(staging_events(spark, data_dir, run_ts), start, end)


# -- quality and monitoring -------------------------------------------------------

URL_TEMPLATE = "https://wx.example.invalid/v1/forecast?latitude={lat}&longitude={lon}&timezone={tz}"
ARCHIVE_START = "2026-01-01"
ARCHIVE_END = "2026-03-31"


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_sites")


def duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_raw_keys(_raw(spark, data_dir))


def validate_loaded_tables(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Row-count checks of raw, hourly, daily and final plus the duplicate-key warning.

    Raises an error that names the first empty table.
    """
    hourly = hourly_flatten(spark, data_dir, run_ts)
    report = quality.validate_loaded(
        _raw(spark, data_dir),
        hourly,
        events.daily_rollup(hourly, run_ts),
        events.final_union(hourly, _forecasts(spark, data_dir), run_ts),
    )
    rows = report.collect()  # one row per check
    quality.raise_on_empty(rows)
    return spark.createDataFrame(rows, report.schema)


def test_weather_models(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    staging = staging_events(spark, data_dir, run_ts)
    return quality.weather_model_tests(
        staging,
        marts.daily_summary(staging),
        marts.temp_trends(marts.daily_means(staging)),
        marts.location_summary(staging),
    )


def stage_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_batch_check(read_input(spark, data_dir, "payload_batch"))


def location_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.location_identity_conflicts(_raw(spark, data_dir))


def ingest_freshness(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    raw = _raw(spark, data_dir)
    latest = payloads.with_problem_reason(payloads.latest_payload_per_location(raw))
    return quality.ingest_freshness(_sites(spark, data_dir), raw, latest, run_ts)


def orphan_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_forecasts(_forecasts(spark, data_dir), _sites(spark, data_dir))


def missing_ingest_days(spark: SparkSession, data_dir: str, start=ARCHIVE_START, end=ARCHIVE_END) -> DataFrame:
    return quality.missing_ingest_days(_sites(spark, data_dir), _raw(spark, data_dir), start, end)


def request_urls(spark: SparkSession, data_dir: str, template: str = URL_TEMPLATE) -> DataFrame:
    return quality.request_urls(_sites(spark, data_dir), template)


# -- forecasts ------------------------------------------------------------------

BIAS_CUTOFF = "2026-03-15 00:00:00"


def latest_forecast_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.latest_forecast_per_hour(_forecasts(spark, data_dir))


def paired_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = payloads.hourly_history(_raw(spark, data_dir), payloads.TEMPERATURE)
    return forecasts.paired_forecast_errors(_forecasts(spark, data_dir), hourly)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_error_by_lead(paired_forecast_errors(spark, data_dir))


def forecast_error_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_error_by_place(paired_forecast_errors(spark, data_dir))


def forecast_bias_correction(spark: SparkSession, data_dir: str, cutoff=BIAS_CUTOFF) -> DataFrame:
    return forecasts.forecast_bias_correction(paired_forecast_errors(spark, data_dir), cutoff)


def temperature_quantiles_by_location(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return forecasts.temperature_quantiles_by_location(staging_events(spark, data_dir, run_ts))


def daily_distinct_places(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return forecasts.daily_distinct_places(staging_events(spark, data_dir, run_ts))


def forecast_skill_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and lead time, whether supplied forecasts beat the last temperature observed before their issue."""
    supplied = _forecasts(spark, data_dir)
    hourly = payloads.hourly_history(_raw(spark, data_dir), payloads.TEMPERATURE)
    return forecasts.skill_over_persistence(
        forecasts.paired_forecast_errors(supplied, hourly), supplied, forecasts.observed_by_place_hour(hourly)
    )


MAX_ISSUE_AGE_HOURS = 48


def stale_forecast_models(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_TS, max_age_hours=MAX_ISSUE_AGE_HOURS
) -> DataFrame:
    """Model versions per place that have issued nothing for ``max_age_hours``."""
    return forecasts.stale_models(_forecasts(spark, data_dir), as_of, max_age_hours)


# -- history --------------------------------------------------------------------

AS_OF = "2026-03-31 00:00:00"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "final_history")


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_history(_history(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return history.history_as_of(_history(spark, data_dir), as_of)


def history_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_change_counts(_history(spark, data_dir))


def snapshot_key_conflicts(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return history.snapshot_key_conflicts(final_union(spark, data_dir, run_ts))


def snapshot_first_run(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return history.snapshot_first_run(final_union(spark, data_dir, run_ts), run_ts)


# -- changes over time -------------------------------------------------------------


def observation_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.observation_settling(_raw(spark, data_dir))


def snapshot_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_growth(read_input(spark, data_dir, "final_history"))
