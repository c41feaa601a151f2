"""Reference SQL (DuckDB dialect) for ``history_trends``: the mart built anew from the archive after the batch."""

from stationflow.operators.marts_sql import DAILY_MEANS_PART, TEMP_TRENDS_PART
from stationflow.operators.payloads_sql import hourly_history_cte
from stationflow.operators.upsert_sql import AFTER_BATCH_CTE

HISTORY_TRENDS_SQL = f"""WITH {AFTER_BATCH_CTE},
{hourly_history_cte('after_first')},
staging_events AS (
  SELECT CAST(obs_ts_utc AS DATE) AS event_date, lat, lon, temp_c, CAST(NULL AS DOUBLE) AS pred_temp_c
  FROM hourly_history
  UNION ALL
  SELECT CAST(forecast_ts_utc AS DATE), lat, lon, NULL, CASE WHEN isnan(pred_temp_c) THEN NULL ELSE pred_temp_c END
  FROM weather_forecasts
),
{DAILY_MEANS_PART},
{TEMP_TRENDS_PART}
SELECT event_date, lat, lon, round(avg_actual_temp, 9) AS avg_actual_temp,
       round(avg_forecast_temp, 9) AS avg_forecast_temp, round(forecast_error, 9) AS forecast_error, moving_avg_7d_actual
FROM temp_trends"""
