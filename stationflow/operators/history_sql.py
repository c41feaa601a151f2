"""Reference SQL (DuckDB dialect) for the history queries in ``history``.

The snapshot runs at 2026-04-01 06:00:00; ``history_as_of`` looks at
2026-03-31 00:00:00.  DuckDB renders doubles as their shortest decimal text,
which is the snapshot key's format.
"""

from stationflow.operators.events_sql import FINAL_UNION_CTE

_EVENT_COLUMNS = "event_ts_utc, lat, lon, temp_c, pred_temp_c, record_type, load_ts_utc"
_RUN_TS = "TIMESTAMP '2026-04-01 06:00:00'"


def _key_text(prefix: str = "") -> str:
    p = prefix
    return (
        f"CAST({p}event_ts_utc AS VARCHAR) || '-' || CAST({p}lat AS VARCHAR) || '-' || "
        f"CAST({p}lon AS VARCHAR) || '-' || {p}record_type"
    )


CURRENT_HISTORY_SQL = f"""SELECT DISTINCT {_EVENT_COLUMNS}, snapshot_key, valid_from
FROM final_history WHERE valid_to IS NULL"""

HISTORY_AS_OF_SQL = f"""SELECT DISTINCT {_EVENT_COLUMNS}, snapshot_key
FROM final_history
WHERE valid_from <= TIMESTAMP '2026-03-31 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-31 00:00:00')"""

HISTORY_CHANGE_COUNTS_SQL = """WITH versions AS (SELECT DISTINCT * FROM final_history),
times AS (
  SELECT valid_from AS run_ts FROM versions UNION SELECT valid_to FROM versions
)
SELECT t.run_ts,
       (SELECT count(*) FROM versions v WHERE v.valid_from = t.run_ts) AS opened,
       (SELECT count(*) FROM versions v WHERE v.valid_to = t.run_ts) AS closed,
       (SELECT count(*) FROM versions v
        WHERE v.valid_from <= t.run_ts AND (v.valid_to IS NULL OR v.valid_to > t.run_ts)) AS open_after
FROM times t WHERE t.run_ts IS NOT NULL"""

SNAPSHOT_KEY_CONFLICTS_SQL = f"""WITH {FINAL_UNION_CTE}
SELECT event_ts_utc, lat, lon, record_type, {_key_text()} AS snapshot_key, count(*) AS rows,
       count(DISTINCT CASE WHEN record_type = 'OBS' THEN temp_c ELSE pred_temp_c END) AS distinct_values
FROM final_union
GROUP BY event_ts_utc, lat, lon, record_type
HAVING event_ts_utc IS NULL OR lat IS NULL OR lon IS NULL OR record_type IS NULL OR count(*) > 1"""

# This run's events whose key is complete and carried by one row.
READY_SOURCE_CTE = f"""{FINAL_UNION_CTE},
counted AS (
  SELECT *, count(*) OVER (PARTITION BY event_ts_utc, lat, lon, record_type) AS n FROM final_union
),
ready AS (
  SELECT {_EVENT_COLUMNS} FROM counted
  WHERE n = 1 AND event_ts_utc IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND record_type IS NOT NULL
)"""

SNAPSHOT_FIRST_RUN_SQL = f"""WITH {READY_SOURCE_CTE}
SELECT {_EVENT_COLUMNS}, {_key_text()} AS snapshot_key,
       {_RUN_TS} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM ready"""


def _snapshot_sql(compared: list[str]) -> str:
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM s.{c}" for c in compared)
    on = " AND ".join(f"o.{k} = s.{k}" for k in ["event_ts_utc", "lat", "lon", "record_type"])
    s_cols = ", ".join(f"s.{c}" for c in _EVENT_COLUMNS.split(", "))
    o_cols = ", ".join(f"o.{c}" for c in _EVENT_COLUMNS.split(", "))
    return f"""WITH {READY_SOURCE_CTE},
open_versions AS (SELECT * FROM final_history WHERE valid_to IS NULL),
closed_versions AS (SELECT * FROM final_history WHERE valid_to IS NOT NULL),
open_next AS (
  SELECT {o_cols}, o.snapshot_key, o.valid_from,
         CASE WHEN s.event_ts_utc IS NOT NULL AND NOT ({same}) THEN {_RUN_TS} END AS valid_to
  FROM open_versions o LEFT JOIN ready s ON {on}
),
opened AS (
  SELECT {s_cols}, {_key_text('s.')} AS snapshot_key, {_RUN_TS} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM ready s LEFT JOIN open_versions o ON {on}
  WHERE o.event_ts_utc IS NULL OR NOT ({same})
)
SELECT * FROM closed_versions
UNION ALL SELECT * FROM open_next
UNION ALL SELECT * FROM opened"""


SNAPSHOT_WEATHER_FINAL_SQL = _snapshot_sql(["temp_c", "pred_temp_c", "record_type", "load_ts_utc"])

SNAPSHOT_VALUES_ONLY_SQL = _snapshot_sql(["temp_c", "pred_temp_c", "record_type"])

# A version starts a new run unless the key's version before it ends there with equal values.
COMPACT_HISTORY_SQL = f"""WITH versions AS (SELECT DISTINCT * FROM final_history),
starts AS (
  SELECT v.*, NOT EXISTS (
    SELECT 1 FROM versions p
    WHERE p.snapshot_key = v.snapshot_key AND p.valid_to = v.valid_from AND p.valid_from < v.valid_from
      AND p.valid_from = (SELECT max(m.valid_from) FROM versions m
                          WHERE m.snapshot_key = v.snapshot_key AND m.valid_from < v.valid_from)
      AND p.event_ts_utc = v.event_ts_utc AND p.lat = v.lat AND p.lon = v.lon
      AND p.temp_c IS NOT DISTINCT FROM v.temp_c AND p.pred_temp_c IS NOT DISTINCT FROM v.pred_temp_c
      AND p.record_type = v.record_type) AS opens
  FROM versions v
),
runs AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY snapshot_key ORDER BY valid_from) AS run FROM starts
)
SELECT arg_min(event_ts_utc, valid_from) AS event_ts_utc, arg_min(lat, valid_from) AS lat, arg_min(lon, valid_from) AS lon,
       any_value(temp_c) AS temp_c, any_value(pred_temp_c) AS pred_temp_c, any_value(record_type) AS record_type,
       arg_min(load_ts_utc, valid_from) AS load_ts_utc, snapshot_key, min(valid_from) AS valid_from,
       CASE WHEN count(*) = count(valid_to) THEN max(valid_to) END AS valid_to
FROM runs GROUP BY snapshot_key, run"""

SNAPSHOT_GROWTH_SQL = """WITH versions AS (SELECT DISTINCT * FROM final_history),
compared AS (
  SELECT v.*, p.snapshot_key IS NULL AS is_new,
         p.temp_c IS NOT DISTINCT FROM v.temp_c AND p.pred_temp_c IS NOT DISTINCT FROM v.pred_temp_c AS is_equal
  FROM versions v LEFT JOIN versions p
    ON p.snapshot_key = v.snapshot_key
   AND p.valid_from = (SELECT max(m.valid_from) FROM versions m
                       WHERE m.snapshot_key = v.snapshot_key AND m.valid_from < v.valid_from)
)
SELECT valid_from AS run_ts, record_type, count(*) AS added, count(*) FILTER (is_new) AS new_keys,
       count(*) FILTER (NOT is_new AND NOT is_equal) AS value_changes,
       count(*) FILTER (NOT is_new AND is_equal) AS load_only,
       (SELECT count(*) FROM versions t WHERE t.record_type = c.record_type AND t.valid_from <= c.valid_from) AS total_after
FROM compared c GROUP BY valid_from, record_type"""


def _redo_run_sql(run_ts: str) -> str:
    """The snapshot at ``run_ts`` over what was known then, and the history without that run and later ones."""
    snapshot = SNAPSHOT_WEATHER_FINAL_SQL.removeprefix("WITH ").replace("2026-04-01 06:00:00", run_ts)
    for table in ["weather_payloads", "weather_forecasts", "final_history"]:
        snapshot = snapshot.replace(table, f"earlier_{table}")
    at = f"TIMESTAMP '{run_ts}'"
    return f"""WITH earlier_weather_payloads AS (SELECT * FROM weather_payloads WHERE ingest_ts_utc <= {at}),
earlier_weather_forecasts AS (SELECT * FROM weather_forecasts WHERE load_ts_utc <= {at}),
earlier_final_history AS (
  SELECT * REPLACE (CASE WHEN valid_to < {at} THEN valid_to END AS valid_to) FROM final_history WHERE valid_from < {at}
),
{snapshot}"""


REDO_SNAPSHOT_RUN_SQL = _redo_run_sql("2026-03-31 06:00:00")
