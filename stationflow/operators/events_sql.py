"""Reference SQL (DuckDB dialect) for the rollup, union and staging in ``events``.

Queries use the default run time 2026-04-01 06:00:00 as load time.  ``*_PART``
constants are single CTEs that expect the CTEs they read to be defined before
them; ``*_CTE`` constants carry their whole chain.
"""

from stationflow.operators.payloads_sql import HOURLY_FLATTEN_CTE

# Needs hourly_flatten.
DAILY_ROLLUP_PART = """daily_rollup AS (
  SELECT location_name, CAST(obs_ts_utc AS DATE) AS date, lat, lon,
         max(temp_c) AS temp_max, min(temp_c) AS temp_min, avg(temp_c) AS temp_mean,
         coalesce(sum(precip_mm), 0.0) AS precip_total, avg(wind_speed_ms) AS wind_speed_avg,
         TIMESTAMP '2026-04-01 06:00:00' AS load_ts_utc
  FROM hourly_flatten
  WHERE location_name IS NOT NULL AND obs_ts_utc IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY 1, 2, 3, 4
)"""

# Needs hourly_flatten.
FINAL_UNION_PART = """final_union AS (
  SELECT obs_ts_utc AS event_ts_utc, lat, lon, temp_c, CAST(NULL AS DOUBLE) AS pred_temp_c,
         'OBS' AS record_type, TIMESTAMP '2026-04-01 06:00:00' AS load_ts_utc
  FROM hourly_flatten
  UNION ALL
  SELECT forecast_ts_utc, lat, lon, CAST(NULL AS DOUBLE),
         CASE WHEN isnan(pred_temp_c) THEN NULL ELSE pred_temp_c END,
         'FCST', TIMESTAMP '2026-04-01 06:00:00'
  FROM weather_forecasts
)"""

# Needs final_union.
STAGING_EVENTS_PART = """staging_events AS (
  SELECT event_ts_utc, CAST(event_ts_utc AS DATE) AS event_date, lat, lon, temp_c, pred_temp_c,
         record_type, load_ts_utc
  FROM final_union
)"""

DAILY_ROLLUP_CTE = f"""{HOURLY_FLATTEN_CTE},
{DAILY_ROLLUP_PART}"""

FINAL_UNION_CTE = f"""{HOURLY_FLATTEN_CTE},
{FINAL_UNION_PART}"""

STAGING_EVENTS_CTE = f"""{FINAL_UNION_CTE},
{STAGING_EVENTS_PART}"""

DAILY_ROLLUP_SQL = f"""WITH {DAILY_ROLLUP_CTE}
SELECT * FROM daily_rollup"""

DAILY_TABLE_ROWS_SQL = f"""WITH {DAILY_ROLLUP_CTE}
SELECT location_name, date, temp_max, temp_min, temp_mean, precip_total, wind_speed_avg, load_ts_utc
FROM daily_rollup"""

FINAL_UNION_SQL = f"""WITH {FINAL_UNION_CTE}
SELECT * FROM final_union"""

STAGING_EVENTS_SQL = f"""WITH {STAGING_EVENTS_CTE}
SELECT * FROM staging_events"""
