"""Reference SQL (DuckDB dialect) for the archive upsert in ``upsert``."""

_RAW = "ingest_id, ingest_ts_utc, location_name, lat, lon, api_url, response_json"


def _apply(archive: str, name: str) -> str:
    """CTE ``name``: ``archive`` after applying the checked batch rows in ``accepted``."""
    return f"""{name} AS (
  SELECT a.ingest_id, a.ingest_ts_utc, a.location_name,
         CASE WHEN k.location_name IS NOT NULL THEN k.lat ELSE a.lat END AS lat,
         CASE WHEN k.location_name IS NOT NULL THEN k.lon ELSE a.lon END AS lon,
         a.api_url,
         CASE WHEN k.location_name IS NOT NULL THEN k.response_json ELSE a.response_json END AS response_json
  FROM {archive} a
  LEFT JOIN accepted k ON a.location_name = k.location_name AND a.ingest_ts_utc = k.ingest_ts_utc
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), x.ingest_ts_utc, x.location_name, x.lat, x.lon, CAST(NULL AS VARCHAR), x.response_json
  FROM accepted x
  WHERE NOT EXISTS (
    SELECT 1 FROM {archive} a WHERE a.location_name = x.location_name AND a.ingest_ts_utc = x.ingest_ts_utc)
)"""


# Distinct batch rows minus non-JSON rows and every row of a conflicting key.
ACCEPTED_BATCH_CTE = """batch_rows AS (
  SELECT DISTINCT location_name, ingest_ts_utc, lat, lon, response_json FROM payload_batch
),
judged AS (
  SELECT *, count(*) OVER (PARTITION BY location_name, ingest_ts_utc) AS variants FROM batch_rows
),
accepted AS (
  SELECT location_name, ingest_ts_utc, lat, lon, response_json FROM judged
  WHERE coalesce(json_valid(response_json), false)
    AND NOT (location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL AND variants > 1)
)"""

# The archive after the batch, as ``after_first``.
AFTER_BATCH_CTE = f"""{ACCEPTED_BATCH_CTE},
{_apply('weather_payloads', 'after_first')}"""

INGEST_PAYLOAD_BATCH_SQL = f"""WITH {AFTER_BATCH_CTE}
SELECT {_RAW} FROM after_first"""

RAW_UPSERT_REPLAY_CHECK_SQL = f"""WITH {ACCEPTED_BATCH_CTE},
{_apply('weather_payloads', 'after_first')},
{_apply('after_first', 'after_second')},
keyed_first AS (SELECT * FROM after_first WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL),
keyed_second AS (SELECT * FROM after_second WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL)
SELECT (SELECT count(*) FROM weather_payloads) AS rows_before,
       (SELECT count(*) FROM after_first) AS rows_after_first,
       (SELECT count(*) FROM after_second) AS rows_after_second,
       (SELECT count(*) FROM after_second) - (SELECT count(*) FROM after_first) AS readded_null_key_rows,
       (SELECT count(*) FROM (SELECT * FROM keyed_first EXCEPT ALL SELECT * FROM keyed_second)) = 0
         AND (SELECT count(*) FROM (SELECT * FROM keyed_second EXCEPT ALL SELECT * FROM keyed_first)) = 0
         AS same_non_null_keys"""

# The archive as JSON Lines records and back: rows whose document is JSON text,
# ingest times cut to whole seconds.
LOAD_PAYLOAD_FILES_SQL = """SELECT CAST(NULL AS VARCHAR) AS ingest_id, date_trunc('second', ingest_ts_utc) AS ingest_ts_utc,
       location_name, lat, lon, CAST(NULL AS VARCHAR) AS api_url, response_json
FROM weather_payloads WHERE coalesce(json_valid(response_json), false)"""

# The archive backfilled day by day over March: ingest days never share a key,
# so each day's accepted rows are added and nothing earlier is matched.
UPSERT_BATCHES_IN_ORDER_SQL = """WITH march AS (
  SELECT DISTINCT CAST(ingest_ts_utc AS DATE) AS day, location_name, ingest_ts_utc, lat, lon, response_json
  FROM weather_payloads
  WHERE ingest_ts_utc >= TIMESTAMP '2026-03-01 00:00:00' AND ingest_ts_utc < TIMESTAMP '2026-04-01 00:00:00'
),
judged AS (
  SELECT *, count(*) OVER (PARTITION BY day, location_name, ingest_ts_utc) AS variants FROM march
),
accepted AS (
  SELECT * FROM judged
  WHERE coalesce(json_valid(response_json), false)
    AND NOT (location_name IS NOT NULL AND variants > 1)
)
SELECT ingest_id, ingest_ts_utc, location_name, lat, lon, api_url, response_json
FROM weather_payloads WHERE ingest_ts_utc < TIMESTAMP '2026-03-01 00:00:00'
UNION ALL
SELECT CAST(NULL AS VARCHAR), ingest_ts_utc, location_name, lat, lon, CAST(NULL AS VARCHAR), response_json
FROM accepted"""
