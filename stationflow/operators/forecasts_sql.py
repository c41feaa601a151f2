"""Reference SQL (DuckDB dialect) for the forecast queries in ``forecasts``."""

from stationflow.operators.payloads_sql import HOURLY_HISTORY_CTE

# Distinct forecast rows with NaN predictions read as NULL.
CLEAN_FORECASTS_CTE = """clean_forecasts AS (
  SELECT DISTINCT forecast_ts_utc, issued_ts_utc, lat, lon,
         CASE WHEN isnan(pred_temp_c) THEN NULL ELSE pred_temp_c END AS pred_temp_c,
         model_name, model_version, load_ts_utc
  FROM weather_forecasts
)"""

LATEST_FORECAST_PER_HOUR_SQL = f"""WITH {CLEAN_FORECASTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY lat, lon, forecast_ts_utc, model_name, model_version
    ORDER BY issued_ts_utc DESC, load_ts_utc DESC NULLS LAST, pred_temp_c DESC NULLS LAST) AS rn
  FROM clean_forecasts
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND forecast_ts_utc IS NOT NULL AND issued_ts_utc IS NOT NULL
    AND model_name IS NOT NULL AND model_version IS NOT NULL
)
SELECT lat, lon, forecast_ts_utc, model_name, model_version, issued_ts_utc, pred_temp_c, load_ts_utc
FROM ranked WHERE rn = 1"""

PAIRED_FORECAST_ERRORS_CTE = f"""{HOURLY_HISTORY_CTE},
{CLEAN_FORECASTS_CTE},
observed AS (
  SELECT lat, lon, obs_ts_utc, avg(temp_c) AS obs_temp_c FROM hourly_history
  WHERE temp_c IS NOT NULL GROUP BY 1, 2, 3
),
paired AS (
  SELECT f.lat, f.lon, f.forecast_ts_utc, f.issued_ts_utc, f.model_name, f.model_version, f.load_ts_utc,
         CAST(floor((epoch_us(f.forecast_ts_utc) - epoch_us(f.issued_ts_utc)) / 3600000000.0) AS BIGINT) AS lead_hours,
         f.pred_temp_c, o.obs_temp_c, f.pred_temp_c - o.obs_temp_c AS error
  FROM clean_forecasts f
  JOIN observed o ON f.lat = o.lat AND f.lon = o.lon AND f.forecast_ts_utc = o.obs_ts_utc
  WHERE f.pred_temp_c IS NOT NULL AND f.issued_ts_utc IS NOT NULL
)"""

PAIRED_FORECAST_ERRORS_SQL = f"""WITH {PAIRED_FORECAST_ERRORS_CTE}
SELECT * FROM paired"""

FORECAST_ERROR_BY_LEAD_SQL = f"""WITH {PAIRED_FORECAST_ERRORS_CTE}
SELECT model_name, lead_hours, count(*) AS pairs, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse
FROM paired GROUP BY 1, 2"""

STREAM_FORECAST_DAILY_SQL = """SELECT CAST(forecast_ts_utc AS DATE) AS event_date, lat, lon,
       avg(CASE WHEN isnan(pred_temp_c) THEN NULL ELSE pred_temp_c END) AS avg_forecast_temp,
       count(*) AS forecast_count
FROM weather_forecasts GROUP BY 1, 2, 3"""

FORECAST_ERROR_BY_PLACE_SQL = f"""WITH {PAIRED_FORECAST_ERRORS_CTE}
SELECT lat, lon, model_name, model_version, count(*) AS pairs, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse
FROM paired GROUP BY 1, 2, 3, 4"""

SKILL_OVER_PERSISTENCE_SQL = f"""WITH {PAIRED_FORECAST_ERRORS_CTE},
compared AS (
  SELECT p.*, o.obs_temp_c AS persistence_c
  FROM (SELECT * FROM paired WHERE issued_ts_utc <= forecast_ts_utc) p
  ASOF JOIN observed o ON p.lat = o.lat AND p.lon = o.lon AND p.issued_ts_utc > o.obs_ts_utc
)
SELECT model_name, lead_hours, count(*) AS pairs, sqrt(avg((pred_temp_c - obs_temp_c) ** 2)) AS rmse,
       sqrt(avg((persistence_c - obs_temp_c) ** 2)) AS persistence_rmse,
       CASE WHEN avg((persistence_c - obs_temp_c) ** 2) > 0
            THEN 1 - avg((pred_temp_c - obs_temp_c) ** 2) / avg((persistence_c - obs_temp_c) ** 2) END AS skill
FROM compared GROUP BY 1, 2"""

STALE_MODELS_SQL = """WITH versions AS (
  SELECT lat, lon, model_name, model_version, max(issued_ts_utc) AS newest_issued_ts_utc, count(*) AS forecasts
  FROM weather_forecasts WHERE issued_ts_utc IS NOT NULL GROUP BY 1, 2, 3, 4
),
models AS (
  SELECT lat, lon, model_name, max(issued_ts_utc) AS newest FROM weather_forecasts GROUP BY 1, 2, 3
)
SELECT v.lat, v.lon, v.model_name, v.model_version, v.newest_issued_ts_utc,
       epoch_us(TIMESTAMP '2026-04-01 06:00:00' - v.newest_issued_ts_utc) / 3600000000.0 AS age_hours, v.forecasts,
       m.newest AS model_newest_issued_ts_utc
FROM versions v JOIN models m ON v.lat IS NOT DISTINCT FROM m.lat AND v.lon IS NOT DISTINCT FROM m.lon
  AND v.model_name IS NOT DISTINCT FROM m.model_name
WHERE v.newest_issued_ts_utc < TIMESTAMP '2026-04-01 06:00:00' - INTERVAL 48 HOUR"""
