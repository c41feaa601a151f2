"""Reference SQL (DuckDB dialect) for the marts and dashboard datasets in ``marts``.

Counts use ``count(*) FILTER`` so that no match gives 0.  Dashboard queries
use the default window 2026-03-10 to 2026-03-20, inclusive.
"""

from stationflow.operators.events_sql import STAGING_EVENTS_CTE

# Needs staging_events.
DAILY_SUMMARY_PART = """daily_summary AS (
  SELECT event_date, lat, lon,
         avg(temp_c) AS avg_actual_temp, avg(pred_temp_c) AS avg_forecast_temp,
         min(temp_c) AS min_actual_temp, max(temp_c) AS max_actual_temp,
         count(*) FILTER (WHERE record_type = 'OBS') AS obs_count,
         count(*) FILTER (WHERE record_type = 'FCST') AS forecast_count
  FROM staging_events GROUP BY event_date, lat, lon
)"""

DAILY_SUMMARY_CTE = f"""{STAGING_EVENTS_CTE},
{DAILY_SUMMARY_PART}"""

DAILY_SUMMARY_SQL = f"""WITH {DAILY_SUMMARY_CTE}
SELECT * FROM daily_summary"""

# Needs staging_events.
LOCATION_SUMMARY_PART = """location_summary AS (
  SELECT lat, lon, count(*) AS total_records,
       avg(temp_c) AS overall_actual_temp, avg(pred_temp_c) AS overall_forecast_temp,
       min(temp_c) AS min_actual_temp, max(temp_c) AS max_actual_temp,
       count(*) FILTER (WHERE record_type = 'OBS') AS total_obs_records,
       count(*) FILTER (WHERE record_type = 'FCST') AS total_forecast_records
  FROM staging_events GROUP BY lat, lon
)"""

LOCATION_SUMMARY_SQL = f"""WITH {STAGING_EVENTS_CTE},
{LOCATION_SUMMARY_PART}
SELECT * FROM location_summary"""

# Needs staging_events.
DAILY_MEANS_PART = """daily_means AS (
  SELECT event_date, lat, lon, avg(temp_c) AS avg_actual_temp, avg(pred_temp_c) AS avg_forecast_temp
  FROM staging_events GROUP BY event_date, lat, lon
)"""

DAILY_MEANS_CTE = f"""{STAGING_EVENTS_CTE},
{DAILY_MEANS_PART}"""

DAILY_MEANS_SQL = f"""WITH {DAILY_MEANS_CTE}
SELECT * FROM daily_means"""

# Needs daily_means.
TEMP_TRENDS_PART = """temp_trends AS (
  SELECT event_date, lat, lon, avg_actual_temp, avg_forecast_temp,
         avg_forecast_temp - avg_actual_temp AS forecast_error,
         round(avg(avg_actual_temp) OVER (
           PARTITION BY lat, lon ORDER BY event_date ASC NULLS LAST
           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 6) AS moving_avg_7d_actual
  FROM daily_means
)"""

TEMP_TRENDS_CTE = f"""{DAILY_MEANS_CTE},
{TEMP_TRENDS_PART}"""

TEMP_TRENDS_SQL = f"""WITH {TEMP_TRENDS_CTE}
SELECT * FROM temp_trends"""

DASHBOARD_TREND_SERIES_SQL = f"""WITH {TEMP_TRENDS_CTE}
SELECT event_date, lat, lon, avg_actual_temp, moving_avg_7d_actual
FROM temp_trends WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'"""

DASHBOARD_RANGE_SERIES_SQL = f"""WITH {DAILY_SUMMARY_CTE}
SELECT event_date, lat, lon, min_actual_temp, max_actual_temp, obs_count
FROM daily_summary WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'"""

DASHBOARD_TILES_SQL = f"""WITH {STAGING_EVENTS_CTE}
SELECT lat, lon, avg(temp_c) AS avg_temp, min(temp_c) AS min_temp, max(temp_c) AS max_temp
FROM staging_events WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'
GROUP BY lat, lon"""
