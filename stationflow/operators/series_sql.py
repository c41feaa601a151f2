"""Reference SQL (DuckDB dialect) for the hourly series in ``series``."""

from stationflow.operators.payloads_sql import HOURLY_HISTORY_CTE, flatten_documents

COMPLETE_HOURLY_SQL = f"""WITH {HOURLY_HISTORY_CTE},
known AS (
  SELECT location_name, obs_ts_utc, temp_c, lead(obs_ts_utc) OVER w AS next_ts, lead(temp_c) OVER w AS next_temp
  FROM hourly_history
  WHERE obs_ts_utc >= TIMESTAMP '2026-01-01' AND obs_ts_utc < TIMESTAMP '2026-04-01'
    AND date_trunc('hour', obs_ts_utc) = obs_ts_utc AND temp_c IS NOT NULL
  WINDOW w AS (PARTITION BY location_name ORDER BY obs_ts_utc)
),
gaps AS (SELECT *, coalesce(date_diff('hour', obs_ts_utc, next_ts), 1) AS gap FROM known)
SELECT location_name, obs_ts_utc + to_hours(i) AS hour_ts,
       CASE WHEN i = 0 THEN temp_c ELSE round(temp_c + (next_temp - temp_c) * i / gap, 9) END AS temp_c,
       i > 0 AS interpolated, CASE WHEN i > 0 THEN gap END AS gap_hours
FROM gaps, unnest(range(gap)) AS r(i)"""

_CONVERTIBLE = """SELECT *,
    CASE WHEN json_type(response_json, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(response_json, '$.utc_offset_seconds') AS DOUBLE) END AS utc_offset,
    json_extract(response_json, '$.hourly_units.wind_speed_10m') AS unit
  FROM (SELECT * FROM weather_payloads WHERE json_valid(response_json)) valid_json
  WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL AND utc_offset BETWEEN -86400 AND 86400
    AND utc_offset = floor(utc_offset) AND CAST(unit AS VARCHAR) IN ('"km/h"', '"m/s"')"""

UTC_HOURLY_HISTORY_SQL = f"""WITH hours AS (
  SELECT *, obs_ts_utc - to_seconds(utc_offset) AS utc_ts
  FROM ({flatten_documents(_CONVERTIBLE, 'location_name, ingest_ts_utc, lat, lon, response_json, utc_offset, unit')})
  WHERE obs_ts_utc IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_name, utc_ts
    ORDER BY ingest_ts_utc DESC, lat ASC NULLS LAST, lon ASC NULLS LAST, response_json ASC NULLS LAST, pos ASC) AS rn
  FROM hours
)
SELECT location_name, utc_ts, lat, lon, temp_c, rel_humidity_pct,
       CASE WHEN CAST(unit AS VARCHAR) = '"km/h"' THEN wind_speed_ms / 3.6 ELSE wind_speed_ms END AS wind_speed_ms,
       precip_mm, ingest_ts_utc AS source_ingest_ts_utc
FROM ranked WHERE rn = 1"""
