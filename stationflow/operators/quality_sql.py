"""Reference SQL (DuckDB dialect) for the checks and monitoring queries in ``quality``.

Run time 2026-04-01 06:00:00, archive period 2026-01-01 to 2026-03-31 and the
default URL template, as in the queries' defaults.
"""

from stationflow.operators.events_sql import DAILY_ROLLUP_PART, FINAL_UNION_PART, STAGING_EVENTS_PART
from stationflow.operators.marts_sql import (
    DAILY_MEANS_PART,
    DAILY_SUMMARY_PART,
    LOCATION_SUMMARY_PART,
    TEMP_TRENDS_PART,
)
from stationflow.operators.payloads_sql import HOURLY_FLATTEN_CTE, LATEST_PER_LOCATION_CTE, document_reason

DUPLICATE_RAW_KEYS_SQL = """SELECT location_name, ingest_ts_utc, count(*) AS rows,
       count(DISTINCT response_json) AS distinct_documents,
       count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN [lat, lon] END) AS distinct_coordinates
FROM weather_payloads
GROUP BY location_name, ingest_ts_utc
HAVING count(*) > 1"""

VALIDATE_LOADED_TABLES_SQL = f"""WITH {HOURLY_FLATTEN_CTE},
{DAILY_ROLLUP_PART},
{FINAL_UNION_PART},
report AS (
  SELECT 1 AS pos, 'row_count' AS check_name, 'raw' AS table_name, (SELECT count(*) FROM weather_payloads) AS value
  UNION ALL SELECT 2, 'row_count', 'hourly', (SELECT count(*) FROM hourly_flatten)
  UNION ALL SELECT 3, 'row_count', 'daily', (SELECT count(*) FROM daily_rollup)
  UNION ALL SELECT 4, 'row_count', 'final', (SELECT count(*) FROM final_union)
  UNION ALL SELECT 5, 'duplicate_keys', 'raw', (SELECT count(*) FROM (
    SELECT 1 FROM weather_payloads GROUP BY location_name, ingest_ts_utc HAVING count(*) > 1))
)
SELECT check_name, table_name, value,
       CASE WHEN check_name = 'row_count' THEN value > 0 ELSE true END AS passed
FROM report"""

# Not-null tests of the staging view and the marts, one SELECT per test.
_NOT_NULL_TESTS = [
    ("staging_events", "event_ts_utc"),
    ("staging_events", "event_date"),
    ("staging_events", "lat"),
    ("staging_events", "lon"),
    ("staging_events", "record_type"),
    ("daily_summary", "event_date"),
    ("daily_summary", "lat"),
    ("daily_summary", "lon"),
    ("temp_trends", "event_date"),
    ("temp_trends", "lat"),
    ("temp_trends", "lon"),
    ("location_summary", "lat"),
    ("location_summary", "lon"),
]
_TESTS_UNION = "\n  UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {m}"
    for m, c in _NOT_NULL_TESTS
)

TEST_WEATHER_MODELS_SQL = f"""WITH {HOURLY_FLATTEN_CTE},
{FINAL_UNION_PART},
{STAGING_EVENTS_PART},
{DAILY_SUMMARY_PART},
{DAILY_MEANS_PART},
{TEMP_TRENDS_PART},
{LOCATION_SUMMARY_PART},
tests AS (
  {_TESTS_UNION}
)
SELECT model, column_name, null_rows, null_rows = 0 AS passed FROM tests"""

STAGE_BATCH_CHECK_SQL = """SELECT count(*) AS batch_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payload_batch)) AS repeated_rows,
       count(*) FILTER (WHERE location_name IS NULL OR ingest_ts_utc IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (
          SELECT location_name, ingest_ts_utc FROM payload_batch
          WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL
          GROUP BY 1, 2 HAVING count(DISTINCT (lat, lon, response_json)) > 1)) AS conflicting_keys,
       count(*) FILTER (WHERE response_json IS NULL OR NOT json_valid(response_json)) AS not_json_rows,
       count(*) > 0 AS accepted
FROM payload_batch"""

LOCATION_IDENTITY_CONFLICTS_SQL = """WITH triples AS (
  SELECT location_name, lat, lon, count(*) AS rows FROM weather_payloads
  WHERE location_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY 1, 2, 3
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY location_name) AS name_places,
            count(*) OVER (PARTITION BY lat, lon) AS place_names
  FROM triples
)
SELECT * FROM counted WHERE name_places > 1 OR place_names > 1"""

INGEST_FRESHNESS_SQL = f"""WITH {LATEST_PER_LOCATION_CTE},
held AS (
  SELECT location_name, count(*) AS documents, max(ingest_ts_utc) AS last_ingest_ts_utc
  FROM weather_payloads WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL GROUP BY 1
), usable AS (
  SELECT location_name, ({document_reason('response_json')}) IS NULL AS newest_valid FROM latest_per_location
)
SELECT s.site_id, s.location_name, coalesce(h.documents, 0) AS documents, h.last_ingest_ts_utc,
       (epoch_us(TIMESTAMP '2026-04-01 06:00:00') - epoch_us(h.last_ingest_ts_utc)) / 3600000000.0 AS hours_since,
       u.newest_valid
FROM weather_sites s
LEFT JOIN held h ON h.location_name = s.location_name
LEFT JOIN usable u ON u.location_name = s.location_name"""

ORPHAN_FORECASTS_SQL = """SELECT f.lat, f.lon, count(*) AS rows,
       min(f.forecast_ts_utc) AS first_forecast_ts_utc, max(f.forecast_ts_utc) AS last_forecast_ts_utc
FROM weather_forecasts f
WHERE NOT EXISTS (SELECT 1 FROM weather_sites s WHERE s.lat = f.lat AND s.lon = f.lon)
GROUP BY f.lat, f.lon"""

MISSING_INGEST_DAYS_SQL = """WITH calendar AS (
  SELECT site_id, location_name,
         CAST(unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM weather_sites
), seen AS (
  SELECT DISTINCT location_name, CAST(ingest_ts_utc AS DATE) AS day FROM weather_payloads
  WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL
)
SELECT c.site_id, c.location_name, c.day FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.location_name = c.location_name AND seen.day = c.day)"""

REQUEST_URLS_SQL = """SELECT site_id, location_name, active,
       CASE WHEN lat IS NULL OR lon IS NULL OR tz IS NULL THEN NULL ELSE
         replace(replace(replace(
           'https://wx.example.invalid/v1/forecast?latitude={lat}&longitude={lon}&timezone={tz}',
           '{lat}', CAST(lat AS VARCHAR)), '{lon}', CAST(lon AS VARCHAR)), '{tz}', tz)
       END AS api_url
FROM weather_sites"""
