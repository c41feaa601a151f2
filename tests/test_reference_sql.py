"""Each query equals its DuckDB reference SQL on the small, medium and odd data."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows
from helpers import data_root

from stationflow.operators import (
    events_sql,
    forecasts_sql,
    history_sql,
    history_trends_sql,
    marts_sql,
    payloads_sql,
    quality_sql,
    restatements_sql,
    series_sql,
    stations_sql,
    upsert_sql,
)
from stationflow.plans import queries as Q
from stationflow.plans import runs as R

CORE = [
    (Q.latest_payload, payloads_sql.LATEST_PAYLOAD_SQL),
    (Q.latest_payload_per_location, payloads_sql.LATEST_PAYLOAD_PER_LOCATION_SQL),
    (Q.payload_problems, payloads_sql.PAYLOAD_PROBLEMS_SQL),
    (Q.payload_problem_summary, payloads_sql.PAYLOAD_PROBLEM_SUMMARY_SQL),
    (Q.hourly_flatten, payloads_sql.HOURLY_FLATTEN_SQL),
    (Q.hourly_history_all_payloads, payloads_sql.HOURLY_HISTORY_ALL_PAYLOADS_SQL),
    (Q.daily_rollup, events_sql.DAILY_ROLLUP_SQL),
    (Q.final_union, events_sql.FINAL_UNION_SQL),
    (Q.daily_summary, marts_sql.DAILY_SUMMARY_SQL),
    (Q.location_summary, marts_sql.LOCATION_SUMMARY_SQL),
    (Q.temp_trends, marts_sql.TEMP_TRENDS_SQL),
]

MORE = [
    (Q.daily_table_rows, events_sql.DAILY_TABLE_ROWS_SQL),
    (Q.staging_events, events_sql.STAGING_EVENTS_SQL),
    (Q.daily_means, marts_sql.DAILY_MEANS_SQL),
    (Q.dashboard_trend_series, marts_sql.DASHBOARD_TREND_SERIES_SQL),
    (Q.dashboard_range_series, marts_sql.DASHBOARD_RANGE_SERIES_SQL),
    (Q.dashboard_tiles, marts_sql.DASHBOARD_TILES_SQL),
    (Q.daily_history_all_payloads, payloads_sql.DAILY_HISTORY_ALL_PAYLOADS_SQL),
    (Q.duplicate_raw_keys, quality_sql.DUPLICATE_RAW_KEYS_SQL),
    (Q.validate_loaded_tables, quality_sql.VALIDATE_LOADED_TABLES_SQL),
    (Q.test_weather_models, quality_sql.TEST_WEATHER_MODELS_SQL),
    (Q.stage_batch_check, quality_sql.STAGE_BATCH_CHECK_SQL),
    (Q.location_identity_conflicts, quality_sql.LOCATION_IDENTITY_CONFLICTS_SQL),
    (Q.ingest_freshness, quality_sql.INGEST_FRESHNESS_SQL),
    (Q.orphan_forecasts, quality_sql.ORPHAN_FORECASTS_SQL),
    (Q.missing_ingest_days, quality_sql.MISSING_INGEST_DAYS_SQL),
    (Q.request_urls, quality_sql.REQUEST_URLS_SQL),
    (Q.latest_forecast_per_hour, forecasts_sql.LATEST_FORECAST_PER_HOUR_SQL),
    (Q.paired_forecast_errors, forecasts_sql.PAIRED_FORECAST_ERRORS_SQL),
    (Q.forecast_error_by_lead, forecasts_sql.FORECAST_ERROR_BY_LEAD_SQL),
    (Q.forecast_error_by_place, forecasts_sql.FORECAST_ERROR_BY_PLACE_SQL),
    (Q.current_history, history_sql.CURRENT_HISTORY_SQL),
    (Q.history_as_of, history_sql.HISTORY_AS_OF_SQL),
    (Q.history_change_counts, history_sql.HISTORY_CHANGE_COUNTS_SQL),
    (Q.snapshot_key_conflicts, history_sql.SNAPSHOT_KEY_CONFLICTS_SQL),
    (Q.snapshot_first_run, history_sql.SNAPSHOT_FIRST_RUN_SQL),
    (R.snapshot_weather_final, history_sql.SNAPSHOT_WEATHER_FINAL_SQL),
    (R.snapshot_values_only, history_sql.SNAPSHOT_VALUES_ONLY_SQL),
    (Q.snapshot_growth_report, history_sql.SNAPSHOT_GROWTH_SQL),
    (Q.observation_settling, payloads_sql.OBSERVATION_SETTLING_SQL),
    (R.compact_snapshot_history, history_sql.COMPACT_HISTORY_SQL),
    (R.assign_station_ids, stations_sql.ASSIGN_STATIONS_SQL),
    (R.restated_daily_weather, restatements_sql.RESTATED_DAYS_SQL),
    (Q.complete_hourly_series, series_sql.COMPLETE_HOURLY_SQL),
    (R.utc_hourly_history, series_sql.UTC_HOURLY_HISTORY_SQL),
    (Q.forecast_skill_over_persistence, forecasts_sql.SKILL_OVER_PERSISTENCE_SQL),
    (Q.stale_forecast_models, forecasts_sql.STALE_MODELS_SQL),
    (R.redo_snapshot_run, history_sql.REDO_SNAPSHOT_RUN_SQL),
    (R.retire_superseded_documents, payloads_sql.NEEDED_DOCUMENTS_SQL),
    (R.refresh_history_trends, history_trends_sql.HISTORY_TRENDS_SQL),
    (R.ingest_payload_batch, upsert_sql.INGEST_PAYLOAD_BATCH_SQL),
    (R.raw_upsert_replay_check, upsert_sql.RAW_UPSERT_REPLAY_CHECK_SQL),
    (R.upsert_batches_in_order, upsert_sql.UPSERT_BATCHES_IN_ORDER_SQL),
    (R.transform_hourly_daily, payloads_sql.HOURLY_FLATTEN_SQL),
    (R.build_final_events, events_sql.FINAL_UNION_SQL),
    (R.build_weather_marts, marts_sql.DAILY_SUMMARY_SQL),
]

CASES = [(q, sql, scale) for q, sql in CORE for scale in ["sf0.001", "sf0.01", "odd"]] + [
    (q, sql, scale) for q, sql in MORE for scale in ["sf0.001", "odd"]
]


@pytest.mark.parametrize("query,sql,scale", CASES, ids=[f"{q.__name__}-{s}" for q, _, s in CASES])
def test_query_matches_reference_sql(spark, query, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
