"""Reference SQL (DuckDB dialect) for the document operators in ``payloads``.

Each constant is a standalone query over the input tables registered as views
under their own names (``weather_payloads``...).  The tests run them in DuckDB
and compare with the Spark results.
"""

# Wall-clock time text: YYYY-MM-DDTHH:MM with optional :SS.
_TIME_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"

_ARRAYS = ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
_MEASURES = {
    "temperature_2m": "temp_c",
    "relative_humidity_2m": "rel_humidity_pct",
    "wind_speed_10m": "wind_speed_ms",
    "precipitation": "precip_mm",
}


def _missing(j: str) -> str:
    return " OR ".join(f"json_type({j}, '$.hourly.{a}') IS DISTINCT FROM 'ARRAY'" for a in _ARRAYS)


def _unequal(j: str) -> str:
    return " OR ".join(
        f"json_array_length({j}, '$.hourly.{a}') <> json_array_length({j}, '$.hourly.time')" for a in _ARRAYS[1:]
    )


def _bad_value(j: str) -> str:
    return " OR ".join(
        f"coalesce(list_bool_or(list_transform(json_extract({j}, '$.hourly.{a}[*]'), "
        f"lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), false)"
        for a in _ARRAYS[1:]
    )


def _reason(j: str) -> str:
    return f"""CASE
      WHEN {j} IS NULL OR NOT json_valid({j}) THEN 'not_json'
      WHEN json_type({j}, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
      WHEN {_missing(j)} THEN 'missing_array'
      WHEN {_unequal(j)} THEN 'unequal_lengths'
      WHEN json_array_length({j}, '$.hourly.time') = 0 THEN 'empty'
      WHEN coalesce(list_bool_or(list_transform(json_extract({j}, '$.hourly.time[*]'), lambda x:
             json_type(x) <> 'NULL' AND NOT (json_type(x) = 'VARCHAR'
               AND regexp_full_match(json_extract_string(x, '$'), '{_TIME_RE}')
               AND try_cast(json_extract_string(x, '$') AS TIMESTAMP) IS NOT NULL))), false) THEN 'bad_time'
      WHEN {_bad_value(j)} THEN 'bad_value'
    END"""


def document_reason(column: str) -> str:
    """SQL expression: first validation reason of the JSON text in ``column``, NULL if valid."""
    return _reason(column)


# Every archive row with its first validation reason (NULL when valid).
PAYLOAD_REASONS_CTE = f"""payload_reasons AS (
  SELECT *, {_reason('response_json')} AS reason FROM weather_payloads
)"""

PAYLOAD_PROBLEMS_SQL = f"""WITH {PAYLOAD_REASONS_CTE}
SELECT location_name, ingest_ts_utc, reason FROM payload_reasons WHERE reason IS NOT NULL"""

PAYLOAD_PROBLEM_SUMMARY_SQL = f"""WITH {PAYLOAD_REASONS_CTE},
counted AS (
  SELECT location_name, coalesce(reason, 'ok') AS reason, count(*) AS documents
  FROM payload_reasons GROUP BY 1, 2
)
SELECT location_name, reason, documents,
       CAST(documents AS DOUBLE) / sum(documents) OVER (PARTITION BY location_name) AS share
FROM counted"""

LATEST_PAYLOAD_SQL = """SELECT location_name, ingest_ts_utc, lat, lon, response_json
FROM weather_payloads WHERE ingest_ts_utc IS NOT NULL
ORDER BY ingest_ts_utc DESC, location_name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
         response_json ASC NULLS LAST
LIMIT 1"""

# The newest document per exact location name.
LATEST_PER_LOCATION_CTE = """latest_per_location AS (
  SELECT location_name, ingest_ts_utc, lat, lon, response_json FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_name
      ORDER BY ingest_ts_utc DESC, lat ASC NULLS LAST, lon ASC NULLS LAST, response_json ASC NULLS LAST) AS rn
    FROM weather_payloads WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_PAYLOAD_PER_LOCATION_SQL = f"""WITH {LATEST_PER_LOCATION_CTE}
SELECT * FROM latest_per_location"""


def flatten_documents(source: str, keep: str) -> str:
    """SELECT with one row per array position of each valid document of ``source``."""
    measures = ",\n      ".join(
        f"list_transform(json_extract(response_json, '$.hourly.{a}[*]'), lambda x: CAST(x AS DOUBLE)) AS {c}"
        for a, c in _MEASURES.items()
    )
    picks = ", ".join(f"{c}[i + 1] AS {c}" for c in _MEASURES.values())
    return f"""SELECT {keep}, i AS pos, CAST(times[i + 1] AS TIMESTAMP) AS obs_ts_utc, {picks}
  FROM (
    SELECT {keep},
      json_extract_string(response_json, '$.hourly.time[*]') AS times,
      {measures}
    FROM ({source}) src WHERE {_reason('response_json')} IS NULL
  ) arrays, unnest(range(len(times))) AS r(i)"""


# Hourly rows of each location's newest document, when that document is valid
# (needs latest_per_location).
HOURLY_FLATTEN_PART = f"""hourly_flatten AS (
  SELECT location_name, obs_ts_utc, lat, lon, temp_c, rel_humidity_pct, wind_speed_ms, precip_mm,
         TIMESTAMP '2026-04-01 06:00:00' AS load_ts_utc
  FROM ({flatten_documents('SELECT * FROM latest_per_location', 'location_name, lat, lon')})
)"""

HOURLY_FLATTEN_CTE = f"""{LATEST_PER_LOCATION_CTE},
{HOURLY_FLATTEN_PART}"""

HOURLY_FLATTEN_SQL = f"""WITH {HOURLY_FLATTEN_CTE}
SELECT * FROM hourly_flatten"""

def hourly_history_cte(archive: str = "weather_payloads", name: str = "hourly_history") -> str:
    """CTE ``name``: the newest valid document's value for every (location, hour) of ``archive``."""
    return f"""{name} AS (
  SELECT location_name, obs_ts_utc, lat, lon, temp_c, rel_humidity_pct, wind_speed_ms, precip_mm,
         ingest_ts_utc AS source_ingest_ts_utc
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_name, obs_ts_utc
      ORDER BY ingest_ts_utc DESC, lat ASC NULLS LAST, lon ASC NULLS LAST, response_json ASC NULLS LAST, pos ASC) AS rn
    FROM ({flatten_documents(
        f'SELECT * FROM {archive} WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL',
        'location_name, ingest_ts_utc, lat, lon, response_json')})
    WHERE obs_ts_utc IS NOT NULL
  ) WHERE rn = 1
)"""


HOURLY_HISTORY_CTE = hourly_history_cte()

HOURLY_HISTORY_ALL_PAYLOADS_SQL = f"""WITH {HOURLY_HISTORY_CTE}
SELECT * FROM hourly_history"""


def daily_history_select(hourly: str = "hourly_history") -> str:
    return f"""SELECT location_name, CAST(obs_ts_utc AS DATE) AS date, lat, lon,
       max(temp_c) AS temp_max, min(temp_c) AS temp_min, avg(temp_c) AS temp_mean,
       coalesce(sum(precip_mm), 0.0) AS precip_total, avg(wind_speed_ms) AS wind_speed_avg, count(*) AS hours
FROM {hourly} WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2, 3, 4"""


DAILY_HISTORY_ALL_PAYLOADS_SQL = f"""WITH {HOURLY_HISTORY_CTE}
{daily_history_select()}"""

OBSERVATION_SETTLING_SQL = f"""WITH {HOURLY_HISTORY_CTE},
documents AS (
  SELECT *, row_number() OVER () AS document FROM (SELECT DISTINCT * FROM weather_payloads)
  WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL
),
readings AS (
  SELECT location_name, ingest_ts_utc, obs_ts_utc, arg_min(struct_pack(t := temp_c), pos).t AS temp_c
  FROM ({flatten_documents('SELECT * FROM documents', 'document, location_name, ingest_ts_utc')})
  WHERE obs_ts_utc IS NOT NULL GROUP BY document, location_name, ingest_ts_utc, obs_ts_utc
),
changes AS (
  SELECT CAST(floor((epoch_us(r.ingest_ts_utc) - epoch_us(r.obs_ts_utc)) / 3600000000.0) AS BIGINT) AS age_hours,
         abs(r.temp_c - h.temp_c) AS change
  FROM readings r JOIN hourly_history h USING (location_name, obs_ts_utc)
  WHERE r.ingest_ts_utc < h.source_ingest_ts_utc
)
SELECT age_hours, count(*) AS readings, count(*) FILTER (change > 0) AS revised, avg(change) AS mean_abs_change,
       max(change) AS max_abs_change
FROM changes WHERE change IS NOT NULL GROUP BY age_hours"""

_DOCUMENT = "location_name, ingest_ts_utc, lat, lon, response_json"

NEEDED_DOCUMENTS_SQL = f"""WITH {LATEST_PER_LOCATION_CTE},
needed AS (
  SELECT {_DOCUMENT} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_name, obs_ts_utc
      ORDER BY ingest_ts_utc DESC, lat ASC NULLS LAST, lon ASC NULLS LAST, response_json ASC NULLS LAST, pos ASC) AS rn
    FROM ({flatten_documents(
        'SELECT * FROM weather_payloads WHERE location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL', _DOCUMENT)})
    WHERE obs_ts_utc IS NOT NULL
  ) WHERE rn = 1
  UNION
  SELECT {_DOCUMENT} FROM latest_per_location
)
SELECT ingest_id, ingest_ts_utc, location_name, lat, lon, api_url, response_json FROM weather_payloads w
WHERE EXISTS (
  SELECT 1 FROM needed n
  WHERE n.location_name = w.location_name AND n.ingest_ts_utc = w.ingest_ts_utc AND n.lat IS NOT DISTINCT FROM w.lat
    AND n.lon IS NOT DISTINCT FROM w.lon AND n.response_json = w.response_json)"""
