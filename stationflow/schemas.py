"""Fixed schemas of the input, stored and derived tables (Spark DDL strings).

All timestamps are zone-less wall-clock values (``timestamp_ntz``).  Every
column is nullable; the not-null tests in ``operators.quality`` say which ones
must be filled.
"""

SITES = (
    "site_id bigint, location_name string, lat double, lon double, tz string, "
    "elevation_m double, active boolean, added_ts_utc timestamp_ntz"
)

# Raw archive of fetched documents; the stage table has the same shape.
RAW = (
    "ingest_id string, ingest_ts_utc timestamp_ntz, location_name string, lat double, "
    "lon double, api_url string, response_json string"
)

# The archive as stored: raw rows plus the ingest date its files are partitioned by.
ARCHIVE_PARTITION = "ingest_date"
RAW_STORED = RAW + f", {ARCHIVE_PARTITION} date"

FORECASTS = (
    "forecast_ts_utc timestamp_ntz, issued_ts_utc timestamp_ntz, lat double, lon double, "
    "pred_temp_c double, model_name string, model_version string, load_ts_utc timestamp_ntz"
)

HOURLY = (
    "location_name string, obs_ts_utc timestamp_ntz, lat double, lon double, temp_c double, "
    "rel_humidity_pct double, wind_speed_ms double, precip_mm double, load_ts_utc timestamp_ntz"
)

# The daily table as stored: the rollup without its lat and lon.
DAILY = (
    "location_name string, date date, temp_max double, temp_min double, temp_mean double, "
    "precip_total double, wind_speed_avg double, load_ts_utc timestamp_ntz"
)

FINAL = (
    "event_ts_utc timestamp_ntz, lat double, lon double, temp_c double, pred_temp_c double, "
    "record_type string, load_ts_utc timestamp_ntz"
)

HISTORY = FINAL + ", snapshot_key string, valid_from timestamp_ntz, valid_to timestamp_ntz"

STAGING = (
    "event_ts_utc timestamp_ntz, event_date date, lat double, lon double, temp_c double, "
    "pred_temp_c double, record_type string, load_ts_utc timestamp_ntz"
)

# Input tables by name, as stored in a data folder.
INPUT_TABLES = {
    "weather_sites": SITES,
    "weather_payloads": RAW,
    "payload_batch": RAW,
    "weather_forecasts": FORECASTS,
    "final_history": HISTORY,
}

# Record tags of the combined event table.
OBS = "OBS"
FCST = "FCST"

# Columns of the event table that identify one event (the snapshot key).
EVENT_KEY = ["event_ts_utc", "lat", "lon", "record_type"]
FINAL_COLUMNS = ["event_ts_utc", "lat", "lon", "temp_c", "pred_temp_c", "record_type", "load_ts_utc"]
HISTORY_COLUMNS = FINAL_COLUMNS + ["snapshot_key", "valid_from", "valid_to"]

# Compared columns of the history: the default tracks every column the
# combined table rewrites, including its load time.
TRACKED_COLUMNS = ["temp_c", "pred_temp_c", "record_type", "load_ts_utc"]
VALUE_COLUMNS = ["temp_c", "pred_temp_c", "record_type"]


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]
